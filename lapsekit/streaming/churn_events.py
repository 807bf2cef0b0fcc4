"""Customers gained, lost and won back, from purchases read as a stream.

The state of a customer is the list of its active spells: times from a first
to a last purchase without a break that counts as churn. A purchase inside a
spell changes nothing, one near its ends extends it, and a late one between
two spells may join them. Purchases can therefore come in any order and any
number of times, and are not kept themselves.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from lapsekit.operators.cleaning import clean_transactions

DAY_MICROS = 86_400_000_000
#: Groups of customers that share a state: a call for each customer would take far longer than its work.
#: States that are stored already depend on this number.
GROUPS = 4_096


def _epoch() -> Column:
    return F.lit("1970-01-01").cast("timestamp_ntz")


def _combined(period: int):
    """Function that reduces a task's purchases to one span for each customer and period."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # The period around 1970 is twice as long, which is still less than a lapse.
            rows = pa.Table.from_batches([batch]).append_column("period", pc.divide(batch.column("at"), period))
            spans = rows.group_by(["customer_id", "period"]).aggregate([("at", "min"), ("at", "max")])
            yield from spans.select(["customer_id", "at_min", "at_max"]).rename_columns(["customer_id", "first", "last"]).to_batches()

    return run


def joined_spells(spans: list[tuple[int, int]], lapse: int) -> list[tuple[int, int]]:
    """Spans of time as spells in order, joined where less than ``lapse`` lies between them."""
    spells: list[tuple[int, int]] = []
    for first, last in sorted(spans):
        if spells and first - spells[-1][1] < lapse:
            spells[-1] = (spells[-1][0], max(last, spells[-1][1]))
        else:
            spells.append((first, last))
    return spells


def _by_customer(rows: Iterable[tuple[str, int, int]]) -> dict[str, list[tuple[int, int]]]:
    found: dict[str, list[tuple[int, int]]] = {}
    for customer, first, last in rows:
        found.setdefault(customer, []).append((first, last))
    return found


def active_spells(purchases: DataFrame, threshold: int = 60) -> DataFrame:
    """Stream of (customer_id, firsts, lasts): all spells of each customer whose spells a batch changed.

    Times are microseconds since 1970. A customer with very many purchases
    reaches its state as one row for each half ``threshold`` and Arrow batch.
    """
    lapse = (threshold + 1) * DAY_MICROS
    tx = clean_transactions(purchases).select("customer_id", F.timestamp_diff("MICROSECOND", _epoch(), F.col("date")).alias("at"))
    spans = tx.mapInArrow(_combined(lapse // 2), "customer_id string, first long, last long")

    def update(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        spells, changed = _by_customer(zip(*state.get)) if state.exists else {}, {}
        for frame in frames:
            for customer, added in _by_customer(zip(*(frame[c].tolist() for c in ("customer_id", "first", "last")))).items():
                before = spells.get(customer, [])
                after = joined_spells([*before, *added], lapse)
                if after != before:
                    spells[customer] = changed[customer] = after
        if changed:
            state.update(tuple(list(x) for x in zip(*((customer, *spell) for customer, of in spells.items() for spell in of))))
            firsts, lasts = ([[spell[i] for spell in of] for of in changed.values()] for i in (0, 1))
            yield pd.DataFrame({"customer_id": list(changed), "firsts": firsts, "lasts": lasts})

    grouped = spans.withColumn("customers", F.pmod(F.xxhash64("customer_id"), F.lit(GROUPS)))
    return grouped.groupBy("customers").applyInPandasWithState(
        update, "customer_id string, firsts array<long>, lasts array<long>", "customers array<string>, firsts array<long>, lasts array<long>",
        "update", GroupStateTimeout.NoTimeout,
    )


def churn_events(spells: DataFrame, threshold: int = 60) -> DataFrame:
    """The events that the spells known so far give, as of the latest purchase of any customer.

    A customer is lost ``threshold`` + 1 days after the last purchase of a
    spell, once that moment has come, whether or not the customer buys again.
    """
    latest = spells.select(F.max(F.element_at("lasts", -1))).scalar()
    lost = F.col("last") + F.lit((threshold + 1) * DAY_MICROS)
    event = lambda name, at, last: F.struct(name.alias("event"), at.alias("at"), last.alias("previous"))
    gained = F.when(F.col("pos") == 0, "new").otherwise("won_back")
    time = lambda micros: F.timestamp_add("MICROSECOND", F.col(micros), _epoch())
    return (
        spells.select("customer_id", "lasts", F.posexplode(F.arrays_zip("firsts", "lasts")).alias("pos", "spell"))
        .select("customer_id", "pos", F.col("spell.firsts").alias("first"), F.col("spell.lasts").alias("last"), F.get("lasts", F.col("pos") - 1).alias("before"))
        .select("customer_id", F.explode(F.array(event(gained, F.col("first"), F.col("before")), event(F.lit("churned"), lost, F.col("last")))).alias("e"))
        .where(F.col("e.at") <= latest)
        .select("customer_id", "e.event", time("e.at").alias("event_time"), time("e.previous").alias("last_purchase"))
    )
