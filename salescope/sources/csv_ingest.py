"""Parse raw ISO-8859-1 CSV export lines into typed order lines, setting bad lines aside.

Parsing runs in the JVM with built-in functions: the line is decoded, split into fields on commas
outside double quotes by one regular expression, unquoted (doubled quotes become one), missing-value
tokens become NULL, and each field is checked and cast. Every line gets an outcome in the same pass:
blank and header lines are skipped, the rest are accepted or rejected with the first failing reason.
Accepted rows and the quarantine are written together as one table partitioned by outcome.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DateType, DoubleType, LongType, StringType, StructField, StructType

from salescope.functions import parse_mdy

# The header line of every export file, in field order.
HEADER = (
    "Row ID,Order ID,Order Date,Ship Date,Ship Mode,Customer ID,Customer Name,Segment,Country,City,State,"
    "Postal Code,Region,Product ID,Category,Sub-Category,Product Name,Sales,Quantity,Discount,Profit"
)
# Field names in file order with their kind: int, dec (decimal number), date (M/d/yyyy) or text.
FIELDS = [
    ("row_id", "int"),
    ("order_id", "text"),
    ("order_date", "date"),
    ("ship_date", "date"),
    ("ship_mode", "text"),
    ("customer_id", "text"),
    ("customer_name", "text"),
    ("segment", "text"),
    ("country", "text"),
    ("city", "text"),
    ("state", "text"),
    ("postal_code", "int"),
    ("region", "text"),
    ("product_id", "text"),
    ("category", "text"),
    ("sub_category", "text"),
    ("product_name", "text"),
    ("sales", "dec"),
    ("quantity", "int"),
    ("discount", "dec"),
    ("profit", "dec"),
]
# Field texts that mean a missing value.
MISSING_TOKENS = ("", "NA", "null", "NaN", "N/A")

# A field: a double-quoted run (quotes doubled inside) ending at a comma or the line end, else any
# text up to the next comma. The line is prefixed with a comma so every field starts with one.
FIELD_PATTERN = r',("(?:[^"]++|"")*+"(?=,|\z)|[^,]*)'
INT_PATTERN = r"^[+-]?[0-9]+\z"
DEC_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\z"

_TYPES = {"int": LongType(), "dec": DoubleType(), "date": DateType(), "text": StringType()}

ACCEPTED_SCHEMA = StructType(
    [StructField("file_name", StringType()), StructField("line_no", LongType())]
    + [StructField(n, _TYPES[k]) for n, k in FIELDS]
)
QUARANTINE_SCHEMA = StructType(
    [
        StructField("file_name", StringType()),
        StructField("line_no", LongType()),
        StructField("reason", StringType()),
        StructField("line", BinaryType()),
    ]
)


def read_export_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of all export files under ``path`` as raw bytes: file_name, line_no, line.

    Large files are read in splits by many tasks, so ``line_no`` only tells lines apart. Lines end in
    LF or CRLF.
    """
    text = spark.read.schema("value string").option("lineSep", "\n").option("recursiveFileLookup", "true").text(path)
    # the text is cut as bytes: it need not be valid UTF-8
    value = F.col("value").cast("binary")
    line = F.when(F.col("value").endswith("\r"), F.substring(value, F.lit(1), F.octet_length("value") - 1)).otherwise(value)
    return text.select(F.col("_metadata.file_name").alias("file_name"), F.monotonically_increasing_id().alias("line_no"), line.alias("line"))


def _unquote(f: Column) -> Column:
    quoted = (F.length(f) >= 2) & f.startswith('"') & f.endswith('"')
    inner = F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))
    value = F.when(quoted, inner).otherwise(f)
    return F.when(value.isin(list(MISSING_TOKENS)), F.lit(None).cast("string")).otherwise(value)


def parse_lines(raw: DataFrame, keep_skipped: bool = True) -> DataFrame:
    """Raw lines with ``outcome`` ('blank', 'header', 'accepted', 'rejected'), ``reason`` and the
    typed fields (NULL unless accepted).

    With ``keep_skipped=False`` blank and header lines are dropped first, by cheap tests on the
    decoded text, so nothing downstream has to filter on the computed outcome (a filter there would
    be pushed below the parse and repeat it).
    """
    text = F.decode(F.col("line"), "ISO-8859-1")
    if not keep_skipped:
        raw = raw.where((F.length(F.trim(text)) > 0) & (text != HEADER))
    fields = F.transform(F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(FIELD_PATTERN), 1), _unquote)
    parsed = raw.select("file_name", "line_no", "line", text.alias("_text"), fields.alias("_f"))
    field = {name: F.col("_f")[i] for i, (name, _) in enumerate(FIELDS)}
    bad_number = F.lit(False)
    bad_date = F.lit(False)
    for name, kind in FIELDS:
        v = field[name]
        if kind == "int":
            as_int = v.try_cast("bigint")
            bad_number = bad_number | (v.isNotNull() & (~v.rlike(INT_PATTERN) | as_int.isNull()))
        elif kind == "dec":
            bad_number = bad_number | (v.isNotNull() & ~v.rlike(DEC_PATTERN))
        elif kind == "date":
            bad_date = bad_date | (v.isNotNull() & parse_mdy(v).isNull())
    reason = (
        F.when(F.size("_f") != len(FIELDS), F.lit("field_count"))
        .when(bad_number, F.lit("bad_number"))
        .when(bad_date, F.lit("bad_date"))
    )
    outcome = (
        F.when(F.length(F.trim(F.col("_text"))) == 0, F.lit("blank"))
        .when(F.col("_text") == HEADER, F.lit("header"))
        .when(reason.isNull(), F.lit("accepted"))
        .otherwise(F.lit("rejected"))
    )
    with_outcome = parsed.withColumn("outcome", outcome).withColumn(
        "reason", F.when(F.col("outcome") == "rejected", reason)
    )
    ok = F.col("outcome") == "accepted"
    typed = []
    for name, kind in FIELDS:
        v = field[name]
        if kind == "int":
            typed.append(F.when(ok, v.cast("bigint")).alias(name))
        elif kind == "dec":
            typed.append(F.when(ok, v.cast("double")).alias(name))
        elif kind == "date":
            typed.append(F.when(ok, parse_mdy(v)).alias(name))
        else:
            typed.append(F.when(ok, v).alias(name))
    return with_outcome.select(
        "file_name",
        "line_no",
        "outcome",
        "reason",
        F.when(F.col("outcome") == "rejected", F.col("line")).alias("line"),
        *typed,
    )


def write_ingest(parsed: DataFrame, path: str) -> None:
    """Write accepted rows and rejected lines (from ``parse_lines(raw, keep_skipped=False)``) as one
    table partitioned by outcome, replacing it."""
    parsed.write.mode("overwrite").partitionBy("outcome").parquet(path)


def read_accepted(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).where(F.col("outcome") == "accepted").select(
        *[F.col(f.name).cast(f.dataType) for f in ACCEPTED_SCHEMA.fields]
    )


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).where(F.col("outcome") == "rejected").select(
        *[F.col(f.name).cast(f.dataType) for f in QUARANTINE_SCHEMA.fields]
    )
