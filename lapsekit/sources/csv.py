"""CSV transaction files.

Writing quotes any text holding the delimiter, quotes or line breaks and
doubles embedded quotes; blanks at either end of a value are kept. Reading
picks each file's encoding from its bytes: UTF-8 when every line is valid
UTF-8, Latin-1 otherwise (Latin-1 accepts any byte, so it is the fallback).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Rows of one written file. Texts may hold line breaks, so a file is always read by one task.
FILE_ROWS = 1_000_000

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

TRANSACTION_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("transaction_date", T.TimestampNTZType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("product_name", T.StringType()),
    ]
)

# A quoted empty field ("") is an empty string and an unquoted empty field
# is null. The CSV reader would turn both into null, so quoted empty fields
# are read as this marker first and mapped back to ''.
_EMPTY_MARK = "\u0000empty\u0000"

_WRITE_OPTIONS = {
    "header": "true",
    "nullValue": "",
    "emptyValue": '""',
    "quoteAll": "false",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "encoding": "UTF-8",
}

_READ_OPTIONS = {
    "header": "true",
    "nullValue": "",
    "emptyValue": _EMPTY_MARK,
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
}


def write_csv(df: DataFrame, path: str, file_rows: int = FILE_ROWS) -> None:
    """Writes ``df`` as a folder of UTF-8 CSV part files with a header row and at most ``file_rows`` others."""
    df.write.mode("overwrite").options(**_WRITE_OPTIONS).option("maxRecordsPerFile", file_rows).csv(path)


def read_transactions_export(spark: SparkSession, path: str) -> DataFrame:
    """Reads files written by :func:`write_csv` back with the transaction schema."""
    df = spark.read.options(**_READ_OPTIONS).option("encoding", "UTF-8").schema(TRANSACTION_SCHEMA).csv(path)
    return restore_empty(df)


def restore_empty(df: DataFrame) -> DataFrame:
    """Maps the empty-field marker of text columns back to ''."""
    texts = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    return df.withColumns({c: F.when(F.col(c) == _EMPTY_MARK, F.lit("")).otherwise(F.col(c)) for c in texts})


def file_encodings(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """``file, encoding`` for every file: UTF-8 when all its lines are valid UTF-8.

    Lines are read as raw bytes by the text source, so the check runs in
    parallel over file splits and never loads a whole file in one place.
    """
    lines = spark.read.text(list(paths)).select(F.input_file_name().alias("file"), "value")
    return lines.groupBy("file").agg(
        F.when(F.bool_and(F.is_valid_utf8("value")), F.lit("UTF-8")).otherwise(F.lit("ISO-8859-1")).alias("encoding")
    )


def read_csv(spark: SparkSession, paths: Sequence[str], infer: bool = True) -> DataFrame:
    """Header CSV files with inferred types and a ``file`` column.

    Files are grouped by detected encoding and each group is read by the CSV
    source with that encoding; the file list itself is metadata, so only one
    row per file reaches the driver.
    """
    groups: dict[str, list[str]] = {}
    for row in file_encodings(spark, paths).collect():
        groups.setdefault(row["encoding"], []).append(row["file"])
    frames = []
    for encoding, files in sorted(groups.items()):
        df = (
            spark.read.options(**_READ_OPTIONS)
            .option("encoding", encoding)
            .option("inferSchema", "true" if infer else "false")
            .csv(files)
            .withColumn("file", F.input_file_name())
        )
        frames.append(df)
    if not frames:
        raise ValueError("no CSV files to read")
    out = frames[0]
    for other in frames[1:]:
        out = out.unionByName(other, allowMissingColumns=True)
    return restore_empty(out)
