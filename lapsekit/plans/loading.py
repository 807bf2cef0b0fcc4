"""Loading jobs over the ``purchases`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsekit.operators import loading
from lapsekit.sources.tables import read_table
from lapsekit.sources.versions import VersionedStore
from lapsekit.sources.workdir import job_folder


def load_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Loads the table into a new store and returns every purchase once, unusable ones with their reason."""
    store = VersionedStore(spark, job_folder(spark, "purchases"))
    loading.load_purchases(store, "initial", read_table(spark, folder, "purchases"))
    tables = [store.read(name) for name in ("purchases", "quarantine") if store.parts(name)]
    if not tables:
        return loading.distinct_purchases(read_table(spark, folder, "purchases")).withColumn("reject_reason", F.lit(None).cast("string"))
    return tables[0].unionByName(tables[1]) if len(tables) > 1 else tables[0]
