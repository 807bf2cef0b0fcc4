"""Canonical purchase transactions.

Every downstream job works on the same four columns: ``customer_id``,
``date`` (timestamp without zone), ``amount`` (double) and ``product``.
Optional *scope* columns (for example ``upload_id``) travel along when many
independent files are analysed in one job.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsekit.functions import is_finite
from lapsekit.operators.ranking import locate_positions, value_positions


@dataclass(frozen=True)
class ColumnMapping:
    """Which source column plays each role; ``product`` is optional."""

    customer_id: str = "customer_id"
    date: str = "transaction_date"
    amount: str = "amount"
    product: str | None = "product_name"


PURCHASES = ColumnMapping()


def usable_rows(customer_id: Column, date: Column, amount: Column) -> Column:
    """Rows with a customer, a date and a finite, non-negative amount."""
    return customer_id.isNotNull() & date.isNotNull() & is_finite(amount) & (amount >= 0)


def clean_transactions(
    raw: DataFrame,
    mapping: ColumnMapping = PURCHASES,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Usable purchase rows under canonical names.

    Drops rows without customer, date or amount and rows whose amount is NaN,
    infinite or negative. Zero amounts, future dates and repeated rows stay,
    and ids are kept exactly as stored. ``keep`` lists extra source columns to
    carry through unchanged (scope keys, ``ingested_at``).
    """
    cid, date, amount = F.col(mapping.customer_id), F.col(mapping.date), F.col(mapping.amount)
    product = F.col(mapping.product) if mapping.product else F.lit(None).cast("string")
    return raw.where(usable_rows(cid, date, amount)).select(
        *[F.col(k) for k in keep],
        cid.cast("string").alias("customer_id"),
        date.alias("date"),
        amount.cast("double").alias("amount"),
        product.cast("string").alias("product"),
    )


def normalize_invoice_lines(lines: DataFrame) -> DataFrame:
    """Turn raw wholesale invoice lines into purchase rows.

    Lines without a customer are dropped; amount is quantity times unit price
    and only positive amounts stay, so cancellations and free lines go. The
    numeric customer id becomes its whole-number text. Repeated lines stay.
    """
    amount = F.col("Quantity").cast("double") * F.col("UnitPrice").cast("double")
    return (
        lines.where(F.col("CustomerID").isNotNull())
        .select(
            F.col("InvoiceNo").alias("transaction_id"),
            F.col("CustomerID").cast("decimal(38,0)").cast("string").alias("customer_id"),
            F.col("InvoiceDate").alias("transaction_date"),
            amount.alias("amount"),
            F.col("Description").alias("product_name"),
        )
        .where(F.col("amount") > 0)
    )


def sample_rows(df: DataFrame, n: int, seed: int = 42) -> DataFrame:
    """Exactly ``min(n, rows)`` rows, a seeded uniform sample without replacement.

    Every stored row copy conceptually draws an independent uniform key and
    the ``n`` smallest keys win. Copies are never materialised one by one:
    equal rows are first counted (a map-side combined aggregate, so a row
    repeated a billion times costs one record), and for a row with ``c``
    copies only the smallest ``min(c, n)`` of its ``c`` keys are generated,
    as exponential order statistics (Renyi's representation). Their running
    sum is a window over at most ``n`` records per distinct row. The result
    is the same for the same seed and input whatever the partitioning, and
    no row appears more often than it occurs.
    """
    cols = df.columns
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    row_hash = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    draws = (
        counted.withColumn("_row", row_hash)
        .withColumn("_j", F.explode(F.sequence(F.lit(1), F.least(F.col("_copies"), F.lit(n)).cast("int"))))
    )
    bits = F.xxhash64(F.col("_row"), F.col("_j"), F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1))
    uniform = (bits.cast("double") + F.lit(0.5)) / F.lit(float(1 << 53))
    spacing = -F.log(F.lit(1.0) - uniform) / (F.col("_copies") - F.col("_j") + F.lit(1)).cast("double")
    order = Window.partitionBy("_row", *cols).orderBy("_j").rowsBetween(Window.unboundedPreceding, 0)
    keyed = draws.withColumn("_key", F.sum(spacing).over(order))
    # The n-th smallest key is located with the bucketed ranks, and the sample is the rows at or below it.
    values, buckets = value_positions(keyed.select("_key"), "_key")
    target = buckets.select("_n").distinct().select((F.least(F.col("_n"), F.lit(n)) - F.lit(1)).alias("_k"))
    cut = locate_positions(values, buckets, target, "_key").select(F.max("_key")).scalar()
    keyed = keyed.where(F.col("_key") <= cut)
    return keyed.orderBy("_key", "_row", *cols, "_j").limit(n).select(*cols)
