"""Results of streams that write only what each batch changed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsekit.sources.versions import VersionedStore

#: Batches whose changes are kept apart before they are merged into one part.
MERGE_EVERY = 100


class LatestRows:
    """The current row of each key of a stream's result.

    A batch adds the rows it changed as a part of its own, and the newest row
    of a key counts. Every ``merge_every`` batches the current rows of all keys
    are written together; parts from before that are replaced one by one as
    batches follow, so their number stays bounded. A batch that a restarted
    stream repeats changes nothing.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], merge_every: int = MERGE_EVERY):
        self.spark, self.path, self.keys, self.merge_every = spark, path, list(keys), merge_every

    def write(self, changed: DataFrame, batch_id: int) -> None:
        """Adds the changed rows of a batch, with one row for each key; for ``foreachBatch``."""
        store = VersionedStore(changed.sparkSession, self.path)
        if str(batch_id) in store.batches():
            return
        rows = changed.withColumn("_batch", F.lit(batch_id))
        slot = batch_id % self.merge_every
        if slot == 0 and batch_id:
            rows = self._newest(store.read("rows").unionByName(rows))
        store.commit(str(batch_id), store.write("rows", rows, str(slot)))

    def _newest(self, rows: DataFrame) -> DataFrame:
        columns = rows.columns
        newest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*[c for c in columns if c not in self.keys]), "_batch").alias("_row"))
        return newest.select(*self.keys, "_row.*").select(*columns)

    def read(self) -> DataFrame:
        return self._newest(VersionedStore(self.spark, self.path).read("rows")).drop("_batch")
