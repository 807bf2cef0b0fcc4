"""Uploaded files: registration, column roles, typing, validation and cleaning.

An upload is one row of ``uploads`` (file name, header, optional column
mapping, declared strftime date format); its data lines are rows of
``upload_lines`` with the unparsed cell texts. Every operator handles all
uploads in one job: lines are processed in parallel with the upload's
metadata attached by a join on ``upload_id`` (the uploads table has one row
per file, so AQE broadcasts it), and per-file results are partially
aggregated ``groupBy(upload_id, ...)`` passes, so one very large file does
not end up in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapsekit.functions import (
    INTEGER_PATTERN,
    NUMBER_PATTERN,
    cell_or_null,
    parse_number,
    parse_wall_time,
    strftime_to_spark,
)
from lapsekit.operators.profiling import VALID_SCORE, quality_score

ROLES = ("customer_id", "date", "amount", "product")
REQUIRED_ROLES = ("customer_id", "date", "amount")

# Lower-case name fragments that identify each role when no mapping is given.
ROLE_KEYWORDS = {
    "customer_id": ("customer_id", "customer", "cust", "client", "user_id", "userid"),
    "date": ("date", "transaction_date", "purchase_date", "order_date", "created"),
    "amount": ("amount", "total", "value", "price", "revenue", "sales"),
    "product": ("product", "item", "sku", "category"),
}

# File suffixes accepted for analysis.
ACCEPTED_SUFFIXES = (".csv", ".xlsx", ".xls")


def accepted(file_name: Column) -> Column:
    name = F.lower(file_name)
    test = F.lit(False)
    for suffix in ACCEPTED_SUFFIXES:
        test = test | name.endswith(suffix)
    return test


def _detected_role(header: Column, role: str) -> Column:
    keywords = F.array(*[F.lit(k) for k in ROLE_KEYWORDS[role]])
    matches = F.filter(header, lambda h: F.exists(keywords, lambda k: F.lower(h).contains(k)))
    return F.try_element_at(matches, F.lit(1))


def role_columns(uploads: DataFrame) -> DataFrame:
    """Uploads with ``<role>_col`` (chosen header name) and ``<role>_pos`` (1-based)."""
    cols = []
    for role in ROLES:
        chosen = F.col(f"column_mapping.{role}")
        named = F.when(F.array_contains(F.col("header"), chosen), chosen)
        name = F.when(F.col("column_mapping").isNotNull(), named).otherwise(_detected_role(F.col("header"), role))
        cols.append(name.alias(f"{role}_col"))
    out = uploads.select("*", *cols)
    return out.select(
        "*",
        *[
            F.when(F.col(f"{r}_col").isNotNull(), F.array_position(F.col("header"), F.col(f"{r}_col")).cast("int")).alias(
                f"{r}_pos"
            )
            for r in ROLES
        ],
    )


def map_columns(uploads: DataFrame) -> DataFrame:
    """One row per upload and role with the chosen column and its position."""
    roles = role_columns(uploads)
    pairs = F.array(
        *[
            F.struct(F.lit(r).alias("role"), F.col(f"{r}_col").alias("column_name"), F.col(f"{r}_pos").alias("position"))
            for r in ROLES
        ]
    )
    return roles.select("upload_id", F.explode(pairs).alias("m")).select("upload_id", "m.role", "m.column_name", "m.position")


def spark_patterns(spark: SparkSession, uploads: DataFrame, fractions: bool = False) -> Column:
    """Spark's pattern for the declared strftime format of each upload.

    With ``fractions``, seconds at the end of a format may carry a decimal fraction.

    There is one format per upload and few distinct ones, so the distinct
    formats are brought to the driver once and translated there.
    """
    formats = [r[0] for r in uploads.select("date_format").distinct().collect() if r[0] is not None]
    pairs = []
    for fmt in sorted(formats):
        try:
            pattern = strftime_to_spark(fmt)
        except ValueError:
            continue
        if fractions and fmt.endswith("%S"):
            pattern += "[.SSSSSSSSS]"
        pairs += [F.lit(fmt), F.lit(pattern)]
    if not pairs:
        return F.lit(None).cast("string")
    return F.element_at(F.create_map(*pairs), F.col("date_format"))


def _cell(pos: Column) -> Column:
    return cell_or_null(F.try_element_at(F.col("fields"), pos))


def detect_column_types(spark: SparkSession, uploads: DataFrame, lines: DataFrame) -> DataFrame:
    """Type of every column of every upload, tested on all of its cells."""
    meta = uploads.select("upload_id", "header", "date_format").withColumn("_pattern", spark_patterns(spark, uploads))
    cells = lines.join(meta, "upload_id").select(
        "upload_id",
        "_pattern",
        F.posexplode("header").alias("_i", "_name"),
        "fields",
    ).select("upload_id", (F.col("_i") + 1).cast("int").alias("position"), _cell(F.col("_i") + 1).alias("c"), "_pattern")
    c = F.col("c")
    stats = cells.groupBy("upload_id", "position").agg(
        F.count(F.lit(1)).alias("_cells"),
        F.count_if(c.isNull()).alias("_nulls"),
        F.count_if(c.isNotNull() & ~c.rlike(INTEGER_PATTERN)).alias("_not_int"),
        F.count_if(c.isNotNull() & ~c.rlike(NUMBER_PATTERN)).alias("_not_num"),
        F.count_if(c.isNotNull() & ~F.lower(c).isin("true", "false")).alias("_not_bool"),
        F.count_if(c.isNotNull() & parse_wall_time(c, F.col("_pattern")).isNull()).alias("_not_date"),
    )
    typed = stats.select(
        "upload_id",
        "position",
        F.when((F.col("_nulls") == 0) & (F.col("_not_int") == 0), "integer")
        .when(F.col("_not_num") == 0, "float")
        .when(F.col("_not_bool") == 0, "boolean")
        .when(F.col("_not_date") == 0, "datetime")
        .otherwise("string")
        .alias("_type"),
    )
    columns = uploads.select("upload_id", F.posexplode("header").alias("_i", "column_name")).select(
        "upload_id", (F.col("_i") + 1).cast("int").alias("position"), "column_name"
    )
    return columns.join(typed, ["upload_id", "position"], "left").select(
        "upload_id", "position", "column_name", F.coalesce(F.col("_type"), F.lit("string")).alias("detected_type")
    )


def line_counts(lines: DataFrame) -> DataFrame:
    return lines.groupBy("upload_id").agg(F.count(F.lit(1)).alias("row_count"))


def table_overview(uploads: DataFrame, lines: DataFrame, n: int = 5) -> DataFrame:
    """Row count, columns and the first ``n`` lines of each upload, nulls as ''."""
    first = Window.partitionBy("upload_id").orderBy("line_no")
    head = lines.withColumn("_r", F.row_number().over(first)).where(F.col("_r") <= n)
    meta = uploads.select("upload_id", F.col("header").alias("columns"))
    joined = head.join(meta, "upload_id").join(line_counts(lines), "upload_id")
    cells = F.transform(
        F.sequence(F.lit(1), F.greatest(F.size("columns"), F.lit(1))),
        lambda i: F.coalesce(cell_or_null(F.try_element_at(F.col("fields"), i)), F.lit("")),
    )
    cells = F.when(F.size("columns") == 0, F.array().cast("array<string>")).otherwise(cells)
    return joined.select("upload_id", "row_count", "columns", "line_no", cells.alias("cells"))


def upload_intake(spark: SparkSession, uploads: DataFrame, lines: DataFrame) -> DataFrame:
    """Accepts files by suffix, counts lines and columns, types every column."""
    types = detect_column_types(spark, uploads, lines).groupBy("upload_id").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("position", "detected_type"))), lambda x: x["detected_type"]).alias(
            "_types"
        )
    )
    base = uploads.select("upload_id", "file_name", accepted(F.col("file_name")).alias("accepted"), F.size("header").cast("int").alias("column_count"))
    out = base.join(line_counts(lines), "upload_id", "left").join(types, "upload_id", "left")
    return out.select(
        "upload_id",
        "file_name",
        "accepted",
        F.coalesce(F.col("row_count"), F.lit(0)).cast("long").alias("row_count"),
        "column_count",
        F.when(F.col("accepted"), F.coalesce(F.col("_types"), F.array().cast("array<string>"))).alias("column_types"),
    )


def upload_validation(uploads: DataFrame, lines: DataFrame) -> DataFrame:
    """Mapping check and data-quality score per upload, before any parsing."""
    roles = role_columns(uploads)
    missing = F.array_compact(
        F.array(*[F.when(F.col(f"{r}_pos").isNull(), F.lit(r)) for r in REQUIRED_ROLES])
    )
    meta = roles.select("upload_id", *[f"{r}_pos" for r in REQUIRED_ROLES], missing.alias("missing_roles"))
    cells = lines.join(meta, "upload_id").select(
        "upload_id", *[_cell(F.col(f"{r}_pos")).alias(r) for r in REQUIRED_ROLES]
    )
    rows = F.count(F.lit(1))
    stats = cells.groupBy("upload_id").agg(
        rows.alias("_rows"),
        F.count_distinct("customer_id").alias("_customers"),
        *[F.try_divide(F.count_if(F.col(r).isNull()), rows).alias(f"_null_{r}") for r in REQUIRED_ROLES],
    )
    out = meta.join(stats, "upload_id", "left")
    n = F.coalesce(F.col("_rows"), F.lit(0))
    customers = F.coalesce(F.col("_customers"), F.lit(0))
    complete = F.size("missing_roles") == 0
    score = quality_score(n, customers, [F.col(f"_null_{r}") for r in REQUIRED_ROLES])
    return out.select(
        "upload_id",
        F.when(complete, score >= VALID_SCORE).otherwise(F.lit(False)).alias("is_valid"),
        F.when(complete, score).otherwise(F.lit(10.0)).alias("quality_score"),
        n.cast("long").alias("row_count"),
        F.when(complete, customers.cast("long")).alias("customer_count"),
        "missing_roles",
    )


def coerce_types(spark: SparkSession, uploads: DataFrame, lines: DataFrame) -> DataFrame:
    """Typed role values of every line of fully mapped uploads, unparseable as null."""
    roles = role_columns(uploads).where(
        F.col("customer_id_pos").isNotNull() & F.col("date_pos").isNotNull() & F.col("amount_pos").isNotNull()
    )
    meta = roles.select(
        "upload_id", "file_name", *[f"{r}_pos" for r in ROLES], spark_patterns(spark, uploads, fractions=True).alias("_pattern")
    )
    joined = lines.join(meta, "upload_id")
    return joined.select(
        "upload_id",
        "line_no",
        _cell(F.col("customer_id_pos")).alias("customer_id"),
        parse_wall_time(_cell(F.col("date_pos")), F.col("_pattern")).alias("date"),
        parse_number(_cell(F.col("amount_pos"))).alias("amount"),
        F.when(F.col("product_pos").isNotNull(), _cell(F.col("product_pos"))).alias("product"),
        "file_name",
        F.col("product_pos").isNotNull().alias("has_product"),
    )


def upload_cleaning(spark: SparkSession, uploads: DataFrame, lines: DataFrame) -> DataFrame:
    """Clean canonical transactions of every accepted, fully mapped upload."""
    typed = coerce_types(spark, uploads, lines).where(accepted(F.col("file_name")))
    return typed.where(
        F.col("customer_id").isNotNull() & F.col("date").isNotNull() & F.col("amount").isNotNull() & (F.col("amount") >= 0)
    ).select("upload_id", "line_no", "customer_id", "date", "amount", "product", "has_product")
