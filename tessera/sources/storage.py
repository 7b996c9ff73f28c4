"""Output tables, quarantines and versioned tables.

Scratch and state folders live under the shared folder named by
``spark.checkpoint.dir``. Where that is unset they go into the session's
warehouse folder, which executors share as well.
"""
import uuid
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, made the context's checkpoint
    folder too so that ``DataFrame.checkpoint`` writes there."""
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured and not sc.getCheckpointDir():
        sc.setCheckpointDir(configured)
    root = sc.getCheckpointDir() or configured
    if not root:
        sc.setCheckpointDir(spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_scratch")
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "overwrite") -> None:
    """Write Parquet; by default a rerun replaces the previous output.

    A partitioned write is first rebalanced on the partition columns, so
    each partition gets few files rather than one per task; AQE still splits
    a partition value that holds much of the data.
    """
    if partition_by:
        df.hint("rebalance", *partition_by).write.mode(mode).partitionBy(*partition_by).parquet(path)
    else:
        df.write.mode(mode).parquet(path)


def write_quarantine(rejected: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write rejected rows, each with its ``reason`` column."""
    write_table(rejected, path, mode=mode)


def write_split(
    flagged: DataFrame,
    accepted: DataFrame,
    rejected: DataFrame,
    output: str | None = None,
    quarantine: str | None = None,
    partition_by: list[str] | None = None,
) -> DataFrame:
    """Write the accepted rows to ``output`` and the rejected ones to
    ``quarantine``, each a new scratch folder where not given, and return the
    accepted rows (see :func:`load_into`). Both are derived from ``flagged``, which is kept
    persisted during the two writes so its input is read and parsed once; a
    lost block is recomputed from its lineage."""
    spark = flagged.sparkSession
    with persisted(flagged):
        write_quarantine(rejected, quarantine or scratch_dir(spark, "quarantine"))
        return load_into(accepted, output, partition_by)


def load_into(df: DataFrame, output: str | None = None, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a table to ``output`` and return it. Where no path is
    given, a new scratch folder is written and its rows are returned as
    stored; the files of a given path may be replaced by a later run."""
    if output:
        write_table(df, output, partition_by=partition_by)
        return df
    output = scratch_dir(df.sparkSession, "table")
    write_table(df, output, partition_by=partition_by)
    # The declared types also hold for partition values, which are text.
    return df.sparkSession.read.schema(df.schema).parquet(output).select(df.columns)


@contextmanager
def persisted(df: DataFrame, when: bool = True):
    """Keep ``df`` persisted (memory, spilling to disk) for the duration of
    a block that runs several actions on it, then release it."""
    if when:
        df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield df
    finally:
        if when:
            df.unpersist()


def read_if_exists(spark: SparkSession, path: str, fmt: str = "parquet", recursive: bool = False) -> DataFrame | None:
    """Read a folder, or None when it does not exist yet."""
    reader = spark.read.format(fmt)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    try:
        return reader.load(path)
    except AnalysisException:
        return None


class VersionedTable:
    """A table rewritten as immutable versions, with a ledger of the batches
    merged into it.

    Each merge writes its data to a new attempt folder, then records a commit
    (version number, data folder, batch id) as a small JSON file. Readers see
    only committed versions, so a stop during a write leaves an unreferenced
    attempt folder and the previous version intact; a restart redoes the
    batch. Batches already in the ledger are skipped, so a replayed batch
    changes nothing.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._known: list | None = None

    def _commits(self) -> list:
        # Read once per object; commits made through this object are added
        # to the cached list (one writer per table).
        if self._known is None:
            log = read_if_exists(self.spark, f"{self.root}/_commits", "json", recursive=True)
            # The ledger holds one small row per merged batch.
            rows = [] if log is None else log.select("version", "data", "batch").orderBy("version").collect()
            self._known = [(r["version"], r["data"], r["batch"]) for r in rows]
        return self._known

    def processed_batches(self) -> set[str]:
        return {batch for _, _, batch in self._commits()}

    def current(self) -> DataFrame | None:
        commits = self._commits()
        if not commits:
            return None
        return self.spark.read.parquet(commits[-1][1])

    def commit(self, data: DataFrame, batch: str) -> None:
        version = len(self._commits()) + 1
        data_path = f"{self.root}/data/{uuid.uuid4().hex}"
        data.write.mode("errorifexists").parquet(data_path)
        record = self.spark.range(1).select(
            F.lit(version).alias("version"), F.lit(data_path).alias("data"), F.lit(batch).alias("batch")
        )
        record.coalesce(1).write.mode("errorifexists").json(f"{self.root}/_commits/v{version:08d}")
        self._commits().append((version, data_path, batch))


class BatchLedger:
    """Records which named batches a job has fully applied.

    A batch is recorded only after its output is committed, so a stop in
    between makes the batch run again; outputs must therefore be idempotent
    per batch (overwrite a partition, or merge by key).
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.path = f"{root.rstrip('/')}/_ledger"
        self._done: set[str] | None = None

    def done(self) -> set[str]:
        # Read once per object, then kept up to date by record().
        if self._done is None:
            log = read_if_exists(self.spark, self.path, "json", recursive=True)
            # One small row per applied batch.
            self._done = set() if log is None else {row["batch"] for row in log.select("batch").collect()}
        return set(self._done)

    def record(self, *batches: str) -> None:
        rows = self.spark.createDataFrame([(b,) for b in batches], "batch string")
        rows.coalesce(1).write.mode("errorifexists").json(f"{self.path}/{uuid.uuid4().hex}")
        self.done()
        self._done.update(batches)

