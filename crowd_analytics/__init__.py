"""Batch and streaming analytics on Spark for a social network, a seated event
with illness reports, a shop, and 2-D point clustering.

Layout:

* ``sources``    – table loaders, delimited text readers/writers, landing-file parsers
* ``functions``  – column helpers, skew-safe prefix scans, deterministic random draws
* ``operators``  – the analytics themselves: plain functions from DataFrames to DataFrames
* ``plans``      – runnable jobs of ``(spark, folder)`` that bind tables to operators,
                   write outputs and carry reference SQL for testing
* ``streaming``  – Structured Streaming versions of the incremental jobs
"""

__all__ = ["session", "schemas"]
