"""Load the library's tables from a folder of Parquet files.

Each table lives at ``<folder>/<name>.parquet``. Columns are cast to the
declared schema so every operator sees the same types whatever wrote the file;
the casts are no-ops when the file already matches, and Catalyst still pushes
filters and column pruning into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowd_analytics import schemas


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema) -> DataFrame:
    """Select the schema's columns in order, cast to the declared types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` with its declared schema."""
    df = spark.read.parquet(table_path(folder, name))
    schema = schemas.BY_TABLE.get(name)
    return conform(df, schema) if schema is not None else df
