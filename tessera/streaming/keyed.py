"""A table kept up to date by key, merged batch by batch."""
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import latest_per_key
from tessera.sources.storage import checkpoint_root, read_if_exists


class KeyedTable:
    """A Parquet table with one row per key, the row of the largest
    ``version`` winning, merged batch by batch.

    Rows are stored in a "home" partition: the ``partition_of`` value of the
    key's first version, kept for good, so a later version never leaves a
    stale copy behind in another partition. A merge writes the home partitions
    of the batch's keys to a new folder, then commits where they now are, with
    the batch's name, as one small file. Stored data is never replaced in
    place: a stop before the commit leaves the table as it was, and the batch
    is merged again; a batch already committed is skipped.
    """

    HOME = "_home"
    _PART = "_part"  # a copy of the home, which names the folders

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str], version: str, partition_of: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys, self.version, self.partition_of = list(keys), version, partition_of

    def _commits(self) -> list:
        log = read_if_exists(self.spark, f"{self.root}/_commits", "json", recursive=True)
        # One short row for each home partition that a merge rewrote.
        return [] if log is None else log.select("number", "batch", "home", "folder").orderBy("number").collect()

    def _read(self, places: dict[str, str]) -> DataFrame | None:
        paths = [f"{folder}/{self._PART}={home}" for home, folder in places.items()]
        return self.spark.read.parquet(*paths) if paths else None

    def current(self) -> DataFrame | None:
        stored = self._read({c["home"]: c["folder"] for c in self._commits() if c["home"] is not None})
        return None if stored is None else stored.drop(self.HOME)

    def merge(self, batch: DataFrame, batch_id: str) -> None:
        commits = self._commits()
        if batch_id in {c["batch"] for c in commits}:
            return
        checkpoint_root(self.spark)
        places = {c["home"]: c["folder"] for c in commits if c["home"] is not None}
        stored = self._read(places)
        home = F.coalesce(F.col(self.partition_of).cast("string"), F.lit("none"))
        homes = batch.groupBy(*self.keys).agg(F.min(home).alias(self.HOME))
        if stored is not None:
            known = stored.select(*self.keys, F.col(self.HOME).alias("_stored")).join(
                homes.select(*self.keys), self.keys, "left_semi"
            )
            homes = homes.join(known, self.keys, "left").select(
                *self.keys, F.coalesce("_stored", self.HOME).alias(self.HOME)
            )
        # Used twice below (the partition list and the merge): computed once.
        homes = homes.checkpoint()
        merged = batch.join(homes, self.keys)
        # The home partitions this batch writes to: a short list.
        touched = [r[0] for r in homes.select(self.HOME).distinct().collect()]
        replaced = self._read({h: places[h] for h in touched if h in places})
        if replaced is not None:
            merged = replaced.unionByName(merged)
        latest = latest_per_key(merged, [*self.keys, self.HOME], self.version)
        folder = f"{self.root}/data/{uuid.uuid4().hex}"
        # Rebalance by home so each partition is written as few files; AQE
        # still splits a home partition that is very large.
        latest.withColumn(self._PART, F.col(self.HOME)).hint("rebalance", self._PART).write.partitionBy(self._PART).parquet(folder)
        self._commit(1 + max((c["number"] for c in commits), default=0), batch_id, touched, folder)

    def _commit(self, number: int, batch_id: str, homes: list[str], folder: str) -> None:
        rows = [(number, batch_id, home, folder) for home in homes or [None]]
        record = self.spark.createDataFrame(rows, "number long, batch string, home string, folder string")
        record.coalesce(1).write.option("ignoreNullFields", False).json(f"{self.root}/_commits/v{number:08d}")
