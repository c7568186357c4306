"""Find credentials in text; a random forest removes the false positives.

A pattern finds every value assigned to a credential name, every password in an address, every private
key, and every long run of key characters with a digit. The forest then judges it by its length, its characters, how much of it dictionary words cover,
the path it comes from and the text around it. Everything runs as Spark SQL expressions and Spark's own
forest.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml import Pipeline
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that announce a credential.
CREDENTIAL_WORDS = r"(?i:token|secret|passw|pwd|api.?key|access.?key|private.?key|auth(?!or)|bearer|credential)"
# Behind such a name and = or :, all up to the closing quote, or up to white space without punctuation at the end.
# The first two conditions only save time: most places fail them at once.
ASSIGNED = (r"(?<=[=:>\s\"'])(?<=[=:]>?\s{0,3}[\"']?)(?<=" + CREDENTIAL_WORDS + r"[\w.-]{0,30}[\"']?\s{0,3}[=:]>?\s{0,3}[\"']?)"
            r"(?:(?<=\")[^\"\r\n]++(?=\")|(?<=')[^'\r\n]++(?=')|(?![=>])[^\s\"'<]*[^\s\"'<,;.)}\]])")
# At least 16 characters of hex, base64 or an identifier, with a digit among them.
RUN = r"(?<![A-Za-z0-9_+/-])(?=[A-Za-z_+/-]*+[0-9])[A-Za-z0-9_+/-]{16,}+(?:={1,2}(?![\w\"'+/=-]))?"
# The password of an address like scheme://user:password@host.
IN_ADDRESS = r"(?<=:)(?<=://[^\s:/@]{0,60}:)[^\s@/]+(?=@)"
# A whole private key with its first and last line.
KEY_BLOCK = (r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----[^-]*+(?:-(?!----)[^-]*+)*+"
             r"-----END [A-Z ]{0,30}PRIVATE KEY-----")
CANDIDATE = f"(?:{KEY_BLOCK}|{IN_ADDRESS}|{ASSIGNED}|{RUN})"
# Forms that only the keys of well-known services and private keys have.
ISSUED = r"^(?:A[KS]IA[A-Z0-9]{16}$|gh[pousr]_[A-Za-z0-9]{36}|glpat-|xox[abprs]-|[sr]k_live_|AIza[\w-]{35}$|-----BEGIN )"
# A candidate (group 2) with up to 40 characters before (1) and after it (3), whatever they belong to.
IN_CONTEXT = rf"(?s)(?={CANDIDATE})(?<=(\A.{{0,39}}|.{{40}}))({CANDIDATE})(?=(.{{0,40}}))"

# Words that show up inside placeholders, names and paths, but hardly in random keys.
DICTIONARY = ["example", "sample", "test", "dummy", "placeholder", "change", "your", "here", "insert", "secret",
              "token", "password", "user", "name", "value", "config", "default", "null", "none", "true", "false",
              "index", "image", "file", "data", "docs", "page", "version", "release", "build", "version", "http",
              "abcdef", "123456", "xxxx", "0000", "[*]{3,}"]
# Words around a value that announce a harmless digest or number.
DIGEST_WORDS = r"(?i)(commit|sha-?\d|md5|checksum|digest|hash|revision|uuid|order|invoice|card|phone|isbn|integrity)"
# Whole parts of a path.
TEST_PATHS = r"(?i)(?:^|[/_.-])(?:tests?|examples?|samples?|fixtures?|mocks?|docs?|lock|md)(?:[/_.-]|$)"

FEATURES = ["length", "changes", "digits", "capitals", "symbols", "spaces", "covered", "named", "assigned", "digest", "test_path", "in_address", "issued"]


def candidates(docs: DataFrame, path: Column | None = None) -> DataFrame:
    """doc_id, text_sha256, ordinal, finding, before, after, path: every candidate with 40 characters on either side."""
    path = F.lit("") if path is None else F.coalesce(path.cast("string"), F.lit(""))
    found = docs.select(F.col("doc_id").cast("long"), path.alias("path"), "text").filter(F.col("text").rlike(CANDIDATE))
    parts = [F.regexp_extract_all("text", F.lit(IN_CONTEXT), F.lit(k)).alias(name)
             for k, name in enumerate(("before", "finding", "after"), 1)]
    return found.select("doc_id", F.sha2("text", 256).alias("text_sha256"), "path", F.posexplode(F.arrays_zip(*parts)).alias(
        "ordinal", "part")).select("doc_id", "text_sha256", "ordinal", "part.finding", "part.before", "part.after", "path")


def with_features(found: DataFrame) -> DataFrame:
    """Add the numbers that the forest reads."""
    finding = F.col("finding")
    size = F.length(finding)
    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace(finding, "[a-z]+", "a"), "[A-Z]+", "B"), "[0-9]+", "1")
    rest = F.length(F.regexp_replace(F.lower(finding), "|".join(DICTIONARY), ""))
    number = {
        "length": F.least(size, F.lit(200)), "changes": (F.length(kinds) - 1) / size,
        "digits": F.regexp_count(finding, F.lit("[0-9]")) / size, "capitals": F.regexp_count(finding, F.lit("[A-Z]")) / size,
        "symbols": F.regexp_count(finding, F.lit("[!@#%^&*?~+|]")) / size, "spaces": F.regexp_count(finding, F.lit(r"\s")) / size,
        "covered": 1 - rest / size, "named": F.col("before").rlike(CREDENTIAL_WORDS),
        "assigned": F.col("before").rlike(r"[=:]>?\s*[\"']?$|(?i)bearer\s+$"),
        "digest": F.concat("before", "after").rlike(DIGEST_WORDS), "test_path": F.col("path").rlike(TEST_PATHS),
        "in_address": F.col("before").rlike(r"://[^\s:/@]*:$"), "issued": finding.rlike(ISSUED),
    }
    return found.withColumns({k: v.cast("double") for k, v in number.items()})


def example_findings(spark: SparkSession, rows: int = 16000, first: int = 0) -> DataFrame:
    """Labelled findings to start from, all made up: random keys and passwords next to credential names or in
    addresses, keys in the form of a known service and private keys are secrets (1), in test files and documentation too; digests, numbers, identifiers, placeholders, plain words
    and code are not (0). Another ``first`` gives other findings."""
    def draw(k: int, n: int) -> Column:
        return F.pmod(F.xxhash64("id", F.lit(k)), F.lit(n)).cast("int")

    def one_of(k: int, *values: str) -> Column:
        return F.array(*map(F.lit, values))[draw(k, len(values))]

    hexes = F.sha2(F.col("id").cast("string"), 256)
    mixed = F.regexp_replace(F.base64(F.unhex(hexes)), "=", "")
    size, short = draw(1, 25) + 16, draw(3, 9) + 7
    name = one_of(2, "token", "api_key", "password", "client_secret", "access-key", "auth", "AUTH0_CLIENT_SECRET")
    word = one_of(4, "hunter", "summer", "dragon", "orange", "required", "everyone", "string", "yesterday", "it", "the", "optional")
    code = one_of(5, "None", "self.token", "getToken()", "os.environ", "${TOKEN}", "process.env.API_KEY", "********", "request.form",
                  "true", "user.password", "config.get(", "changeme")
    path = one_of(6, "", "", "src/settings.py", "tests/fixtures/login.json", "docs/setup.md", "news")
    short_hex, short_mixed = F.substr(hexes, F.lit(1), size), F.substr(mixed, F.lit(1), size)
    no_digit = F.translate(short_mixed, "0123456789+/", "qWeRtyUiOpLk")
    marked = F.translate(mixed, "ABCDEFGHIJ", "!@#%^&*?!@")
    forty, digits = F.left(hexes, F.lit(40)), F.left(F.translate(hexes, "abcdef", "123456"), F.lit(16))
    assigned = F.concat(name, one_of(7, ' = "', "=", ": ", '": "', "='"))
    nearby = F.concat(F.lit("commit 9f8a7b6c "), assigned)
    weak = F.concat(word, F.substr(digits, F.lit(1), draw(8, 4) + 1), one_of(9, "", "!", "!", "#", "?"))
    address = one_of(11, "postgres://admin:", "https://deploy:", "redis://:", "amqp://guest:")
    capitals = F.left(F.upper(F.translate(mixed, "+/", "QX")), F.lit(16))
    block = F.concat(F.lit("-----BEGIN RSA PRIVATE KEY-----\n"), mixed, F.lit("\n-----END RSA PRIVATE KEY-----"))
    anywhere = one_of(12, "", "see ", "commit ", "and then ")
    kinds = [(weak, address, 1), (F.substr(marked, F.lit(1), short), address, 1), (short_mixed, address, 1), (code, address, 0),
             (F.concat(one_of(13, "AKIA", "ASIA"), capitals), anywhere, 1), (block, anywhere, 1),
             (F.concat(F.lit("ghp_"), F.left(F.translate(mixed, "+/", "ab"), F.lit(36))), anywhere, 1),
             (short_hex, assigned, 1), (short_mixed, assigned, 1), (forty, assigned, 1), (forty, nearby, 1), (no_digit, assigned, 1),
             (F.lower(no_digit), assigned, 1), (F.substr(marked, F.lit(1), short), assigned, 1),
             (F.substr(marked, F.lit(1), size), assigned, 1), (F.substr(mixed, F.lit(1), short), assigned, 1), (weak, assigned, 1),
             (forty, F.lit("commit "), 0), (hexes, F.lit("sha256: "), 0), (digits, F.lit("and then "), 0), (forty, F.lit("see "), 0),
             (forty, F.concat(assigned, F.lit('x1" at commit ')), 0), (digits, F.lit("card number "), 0),
             (F.concat(F.lit("your-"), name, F.lit("-here-12345")), assigned, 0), (word, assigned, 0), (code, assigned, 0),
             (F.concat_ws(" ", word, F.lit("is what they"), word), assigned, 0), (F.left(digits, draw(10, 5) + 1), assigned, 0),
             (F.concat(F.lit("docs/page/image_file_"), F.left(digits, F.lit(3))), F.lit("in "), 0)]
    made = F.element_at(F.array(*[F.struct(f.alias("finding"), b.alias("before"), F.lit(y).alias("secret")) for f, b, y in kinds]),
                        draw(0, len(kinds)) + 1)
    return spark.range(first, first + rows).select(made.alias("made"), path.alias("path")).select("made.*", "path", F.lit("").alias("after"))


def learn_secrets(labelled: DataFrame, trees: int = 30, depth: int = 7) -> PipelineModel:
    """Fit the forest on findings with columns finding, before, after, path and secret (0 or 1)."""
    forest = RandomForestClassifier(featuresCol="features", labelCol="secret", numTrees=trees, maxDepth=depth, seed=1)
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), forest]).fit(with_features(labelled))


def find_secrets(docs: DataFrame, model: PipelineModel, path: Column | None = None, threshold: float = 0.5) -> DataFrame:
    """Every candidate in every whole text with the forest's verdict.

    Returns doc_id, ordinal (0 for the first candidate of a text), finding, score (0 to 1) and secret
    (score at or above ``threshold``). Texts that are null or hold no candidate have no row; rows
    repeated under one doc_id have theirs repeated.
    """
    return judged(docs, model, path, threshold).drop("text_sha256")


def judged(docs: DataFrame, model: PipelineModel, path: Column | None, threshold: float = 0.5) -> DataFrame:
    """What ``find_secrets`` returns, with the digest of the text."""
    score = vector_to_array("probability")[1]
    return model.transform(with_features(candidates(docs, path))).select(
        "doc_id", "text_sha256", "ordinal", "finding", score.alias("score"), (score >= threshold).alias("secret"))


def mask_secrets(docs: DataFrame, model: PipelineModel, path: Column | None = None, mask: str = "[secret]") -> DataFrame:
    """The rows of ``docs``, all columns, with every secret in ``text`` replaced by ``mask``.

    A secret goes wherever it is a candidate; one of 16 characters or more, which is no common word, goes everywhere.
    """
    secrets = judged(docs, model, path).filter("secret").groupBy(F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_sha256")).agg(
        F.collect_set("finding").alias("_secrets"))
    suspect = F.coalesce(F.col("text").rlike(CANDIDATE), F.lit(False))
    found = F.transform(F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0)),
                        lambda f: F.when(F.array_contains("_secrets", f), F.lit(mask)).otherwise(f))
    pieces = F.zip_with(F.split("text", CANDIDATE, -1), found, lambda between, f: F.concat(between, F.coalesce(f, F.lit(""))))
    # longest first, so that a secret within another one does not break it up
    ordered = F.array_sort(F.filter("_secrets", lambda s: F.length(s) >= 16), lambda a, b: F.length(b) - F.length(a))
    clean = F.aggregate(ordered, F.array_join(pieces, ""), lambda text, secret: F.replace(text, secret, F.lit(mask)))
    same = F.col("doc_id").cast("long").eqNullSafe(F.col("_id")) & (F.sha2("text", 256) == F.col("_sha256"))
    masked = docs.filter(suspect).join(secrets, same, "left")
    text = F.when(F.col("_secrets").isNull(), F.col("text")).otherwise(clean)
    return docs.filter(~suspect).unionByName(masked.withColumn("text", text).select(*docs.columns))
