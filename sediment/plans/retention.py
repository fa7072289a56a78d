"""Retention of landed batches: cold storage after 30 days, deletion after 180.

A store keeps its landed batches in a hot area and moves old ones to a cold
area of the same file system, to which cheaper storage can be assigned. A batch moves
by renaming its folder, in one step and without touching its files, so that a
sweep can stop anywhere and be run again.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sediment.contracts import CONTRACTS, StorageSettings
from sediment.plans.bronze import ENTITIES, extracts
from sediment.session import ensure_checkpoint_dir, work_dir
from sediment.sources import bronze

SETTINGS = StorageSettings()


class LandedStore:
    """Landed batches below a folder that the store makes for itself.

    It moves and deletes only what it landed; silver and gold lie elsewhere.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        root = work_dir(spark, "landed")
        self.hot, self.cold = f"{root}/hot", f"{root}/cold"
        self.manifests: DataFrame | None = None

    def land(self, batches: dict[str, DataFrame]) -> DataFrame:
        """Land extracts by entity; returns the manifests of all batches landed so far."""
        self.manifests = bronze.land_entities(self.spark, batches, self.hot)
        return self.manifests

    def _folders(self, batch) -> tuple:
        """The batch's hot and cold folder, and the file system they are on."""
        jvm = self.spark._jvm
        paths = [jvm.org.apache.hadoop.fs.Path(bronze.batch_folder(area, batch.entity, batch.ingest_date, batch.batch_id)) for area in (self.hot, self.cold)]
        return *paths, paths[0].getFileSystem(self.spark._jsc.hadoopConfiguration())

    def chill(self, batch) -> None:
        """Move a batch to the cold area; one that was landed again replaces its older files there."""
        hot, cold, files = self._folders(batch)
        if files.exists(hot):
            files.delete(cold, True)
            files.mkdirs(cold.getParent())
            if not files.rename(hot, cold):
                raise OSError(f"cannot move {hot} to {cold}")

    def delete(self, batch) -> None:
        hot, cold, files = self._folders(batch)
        files.delete(hot, True)
        files.delete(cold, True)

    def sweep(self, as_of: dt.date, delete_expired: bool = False) -> None:
        """Bring every batch to the area of its age; expired ones stay cold unless deletion is asked for.

        What was moved is then compared with the manifests by MD5.
        """
        age = F.datediff(F.lit(as_of), "ingest_date")
        due = self.manifests.select("entity", "ingest_date", "batch_id", age.alias("age")).where(F.col("age") >= SETTINGS.raw_cold_days).collect()
        expired = [b for b in due if delete_expired and b.age >= SETTINGS.raw_expire_days]
        with ThreadPoolExecutor(max_workers=8) as pool:
            list(pool.map(self.chill, [b for b in due if b not in expired]))
            list(pool.map(self.delete, expired))
        self.verify()

    def verify(self) -> None:
        """Raise if a file in the cold area is not as it was landed."""
        claimed = self.manifests.select(F.explode("files").alias("f")).select(F.substring_index("f.key", "/", -1).alias("name"), "f.checksum")
        name = F.substring_index("path", "/", -1).alias("name")
        for folder in self._held(self.cold).values():
            changed = bronze.part_files(self.spark, folder).select(name, "checksum").join(claimed, ["name", "checksum"], "left_anti")
            if bad := changed.first():
                raise RuntimeError(f"{bad.name} changed while it was moved")

    def _held(self, area: str) -> dict[str, str]:
        """The folders of the entities that the area holds."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path
        folders = {e: bronze.entity_folder(area, e) for e in CONTRACTS}
        files = path(area).getFileSystem(self.spark._jsc.hadoopConfiguration())
        return {e: f for e, f in folders.items() if files.exists(path(f))}

    def tiers(self) -> DataFrame:
        """(batch_id, entity, ingest_date, tier, stored_rows) of every landed batch, as its files lie now."""
        stored = [self.spark.createDataFrame([], "batch_id string, tier string, stored_rows bigint")]
        for tier, area in (("hot", self.hot), ("cold", self.cold)):
            for entity, folder in self._held(area).items():
                counts = bronze.record_counts(self.spark, folder, len(CONTRACTS[entity].columns))
                batch = F.regexp_extract("path", "batch_id=([^/]+)", 1).alias("batch_id")
                stored.append(counts.groupBy(batch).agg(F.lit(tier).alias("tier"), F.sum("rows").alias("stored_rows")))
        found = self.manifests.select("batch_id", "entity", "ingest_date").join(reduce(DataFrame.union, stored), "batch_id", "left")
        return found.na.fill({"tier": "deleted", "stored_rows": 0})


def apply_bronze_retention(spark: SparkSession, base: str, dates=("2024-03-20", "2024-08-12")) -> DataFrame:
    """Land every batch, then sweep on each date with deletion; where each batch was after every sweep."""
    ensure_checkpoint_dir(spark)
    store = LandedStore(spark)
    store.land(extracts(spark, base, ENTITIES))
    found = []
    for day in dates:
        store.sweep(dt.date.fromisoformat(day), delete_expired=True)
        state = store.tiers().select(F.lit(day).cast("date").alias("as_of"), "batch_id", "entity", "ingest_date", "tier", "stored_rows")
        found.append(state.checkpoint())
    return reduce(DataFrame.union, found)
