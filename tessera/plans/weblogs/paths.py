"""Jobs over the paths of visitors through the site."""
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions import epoch_seconds_ntz
from tessera.operators import bucketed_neighbour
from tessera.plans.weblogs.jobs import requests
from tessera.sources.storage import checkpoint_root, scratch_dir

# A day's hosts as a HyperLogLog sketch with 2**14 cells, a standard error below 1%.
_SKETCH_BITS = 14
_SKETCHES = "log_day date, hosts binary"


def url_transitions(spark: SparkSession, tables_dir: str, gap_seconds: int = 1800) -> DataFrame:
    """How often a request for one URL is followed by one for another within
    the same visit (as in ``host_sessions``), by how many hosts, and as a share
    of all that follow the first.

    A request finds the next one of its host within its clock hour, and across
    hours through a table with a row per host and hour, so a hot host is
    spread over its hours.
    """
    log = requests(spark, tables_dir).select("host", "line_id", "url", epoch_seconds_ntz("request_ts").alias("time"))
    log = log.withColumn("hour", F.floor(F.col("time") / 3600))
    steps = bucketed_neighbour(log, ["host"], "hour", ["time", "line_id"], ["url", "time"])
    steps = steps.where(F.col("next_time") - F.col("time") <= gap_seconds)
    # Per host first, so that no URL's hosts are gathered in one task.
    by_host = steps.groupBy(F.col("url").alias("from_url"), F.col("next_url").alias("to_url"), "host").count()
    pairs = by_host.groupBy("from_url", "to_url").agg(F.sum("count").alias("transitions"), F.count("*").alias("hosts"))
    leaving = by_host.groupBy("from_url").agg(F.sum("count").alias("leaving"))
    return pairs.join(leaving, "from_url").withColumn("share", F.col("transitions") / F.col("leaving")).drop("leaving")


def url_importance(
    spark: SparkSession, tables_dir: str, damping: float = 0.85, tolerance: float = 0.01, gap_seconds: int = 1800
) -> DataFrame:
    """The share of steps that an endless reader spends on each URL. With
    probability ``damping`` the reader follows a transition of
    :func:`url_transitions`, by its share; otherwise, and always where none
    leads on, any URL is equally likely.

    Each importance is within ``tolerance`` of its exact value. All of them
    together are off by at most ``damping / (1 - damping)`` times the last
    change, and none is below ``(1 - damping) / URLs``: steps go on until the
    first is that small a part of the second. Every step is a join and a sum
    in Spark, written to the checkpoint folder to cut its lineage.
    """
    checkpoint_root(spark)
    urls = requests(spark, tables_dir).groupBy("url").count().where("url is not null").checkpoint()
    n, all_requests = urls.agg(F.count("*"), F.sum("count")).first()
    if not n:
        return urls.select("url", F.lit(0.0).alias("importance"))
    ways = url_transitions(spark, tables_dir, gap_seconds).select("from_url", "to_url", "share").checkpoint()
    leaving = ways.select(F.col("from_url").alias("url"), F.lit(True).alias("leads_on")).distinct()
    # Requests are near the result, so few steps are needed.
    at = urls.join(leaving, "url", "left").select("url", F.coalesce("leads_on", F.lit(False)).alias("leads_on"), (F.col("count") / all_requests).alias("importance")).checkpoint()
    least = tolerance * (1 - damping) / n
    change = 1.0
    while change * damping / (1 - damping) > least:
        stuck = at.agg(F.coalesce(F.sum(F.when(~F.col("leads_on"), F.col("importance"))), F.lit(0.0))).first()[0]
        jumps = (1 - damping + damping * stuck) / n
        arriving = ways.join(at, F.col("from_url") == F.col("url")).groupBy("to_url").agg(F.sum(F.col("importance") * F.col("share")).alias("arriving"))
        step = at.join(arriving, F.col("url") == F.col("to_url"), "left")
        now = F.lit(jumps) + damping * F.coalesce("arriving", F.lit(0.0))
        at = step.select("url", "leads_on", now.alias("importance"), F.abs(now - F.col("importance")).alias("change")).checkpoint()
        change = at.agg(F.sum("change")).first()[0]
    return at.select("url", "importance")


def distinct_hosts_any_period(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Approximate number of distinct hosts over every range of days.

    Each day's hosts are summarised once, as a sketch of a few kilobytes, in
    the table ``state_dir``; days already there are left as they are, so a new
    day reads and writes only itself. All periods are answered from the
    sketches, without the log. Estimates are within 5%.
    """
    path = f"{state_dir or scratch_dir(spark, 'host-sketches')}/days"
    log = requests(spark, tables_dir)
    try:
        known = spark.read.schema(_SKETCHES).parquet(path).select("log_day").distinct()
        log = log.join(F.broadcast(known), "log_day", "left_anti")  # one row per day
    except AnalysisException:
        pass  # the first run
    sketches = log.groupBy("log_day").agg(F.hll_sketch_agg("host", F.lit(_SKETCH_BITS)).alias("hosts"))
    sketches.write.mode("append").partitionBy("log_day").parquet(path)
    # One row per day, so a single task can pair the days and merge sketches.
    days = spark.read.schema(_SKETCHES).parquet(path)
    so_far = F.collect_list("log_day").over(Window.orderBy("log_day"))
    periods = days.withColumn("so_far", so_far).select("log_day", "hosts", F.explode("so_far").alias("first_day"))
    merged = F.hll_union_agg("hosts").over(Window.partitionBy("first_day").orderBy("log_day"))
    return periods.select("first_day", F.col("log_day").alias("last_day"), F.hll_sketch_estimate(merged).cast("double").alias("hosts"))
