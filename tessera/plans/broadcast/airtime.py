"""Jobs over the seconds that entries are on air, rather than their rows.

An entry airs from its LogDate at its StartTime for its duration, past
midnight if need be. Jobs use the latest recorded version of each entry.
"""
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions import clock_seconds, epoch_to_ntz, safe_ratio
from tessera.operators import sum_or_zero
from tessera.plans.broadcast.core import is_commercial, with_duration
from tessera.plans.broadcast.jobs import _with_class_code, latest_entries

HOUR = 3600


def _entries(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """Latest entries with ``duration_seconds`` and whether they are ``commercial``."""
    latest = latest_entries(spark, tables_dir, "LogServiceID", "LogDate", "ProgramClassID", "Duration", *columns)
    coded = _with_class_code(spark, tables_dir, with_duration(latest))
    return coded.withColumn("commercial", F.coalesce(is_commercial(), F.lit(False)))


def _aired(entries: DataFrame) -> DataFrame:
    """Entries with airtime, on air from ``start`` up to ``end``, in seconds
    since 1970 by the local clock."""
    start = F.unix_date("LogDate").cast("bigint") * (24 * HOUR) + clock_seconds("StartTime")
    timed = entries.where(F.col("duration_seconds") > 0).withColumn("start", start)
    return timed.withColumn("end", F.col("start") + F.col("duration_seconds"))


def _slots(seconds: int) -> Column:
    """The slots of so many seconds that ``start`` to ``end`` touches."""
    return F.sequence(F.floor(F.col("start") / seconds), F.floor((F.col("end") - 1) / seconds))


def commercial_seconds_per_clock_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commercial seconds that each service aired in every clock hour, for
    checks against hourly limits. An entry is split where it crosses an hour;
    entries that overlap each count in full."""
    aired = _aired(_entries(spark, tables_dir, "StartTime").where("commercial"))
    hours = aired.select("LogServiceID", "start", "end", F.explode(_slots(HOUR)).alias("hour"))
    inside = F.least("end", (F.col("hour") + 1) * HOUR) - F.greatest("start", F.col("hour") * HOUR)
    per_hour = hours.groupBy("LogServiceID", "hour").agg(F.sum(inside).alias("commercial_seconds"), F.count("*").alias("entries"))
    return per_hour.select("LogServiceID", epoch_to_ntz(F.col("hour") * HOUR).alias("hour_start"), "commercial_seconds", "entries")


def simulcast_airtime(spark: SparkSession, tables_dir: str, slot_seconds: int = 1800) -> DataFrame:
    """Pairs of services that air the same programme title at the same time,
    with the pairs of entries that do and the seconds those share.

    Entries meet by title and time slot, so a title that all services air all
    day is spread over its slots. A pair that meets in several slots counts in
    the one where the later entry starts.
    """
    programmes = _aired(_entries(spark, tables_dir, "StartTime", "ProgramTitle").where("not commercial and ProgramTitle is not null"))
    placed = programmes.select("ProgramTitle", "LogServiceID", "start", "end", F.explode(_slots(slot_seconds)).alias("slot"))
    a, b = (placed.select("ProgramTitle", "slot", *[F.col(c).alias(f"{c}_{side}") for c in ("LogServiceID", "start", "end")]) for side in "ab")
    begin, end = F.greatest("start_a", "start_b"), F.least("end_a", "end_b")
    both = a.join(b, ["ProgramTitle", "slot"]).where(
        (F.col("LogServiceID_a") < F.col("LogServiceID_b")) & (begin < end) & (F.floor(begin / slot_seconds) == F.col("slot"))
    )
    return both.groupBy(F.col("LogServiceID_a").alias("service_a"), F.col("LogServiceID_b").alias("service_b")).agg(
        F.count("*").alias("simulcasts"), F.sum(end - begin).alias("shared_seconds")
    )


def commercial_load_by_title(spark: SparkSession, tables_dir: str, slot_size: int = 64) -> DataFrame:
    """How much advertising follows each programme title before the next
    programme of the same service and day begins.

    The last programme is carried forward within slots of ``slot_size``
    sequence numbers. Commercials before a slot's first programme belong to
    the last one of an earlier slot, found in a table with a row per slot, so
    no service-day is ordered in one task.
    """
    order = ["SequenceNO", "BroadcastLogID"]
    day = ["LogServiceID", "LogDate"]
    entries = _entries(spark, tables_dir, "SequenceNO", "ProgramTitle").withColumn("slot", F.floor(F.col("SequenceNO") / slot_size))
    # A struct, as a programme without a title is a programme too.
    programme = F.when(~F.col("commercial"), F.struct("ProgramTitle"))
    so_far = Window.partitionBy(*day, "slot").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    entries = entries.withColumn("programme", F.last(programme, ignorenulls=True).over(so_far))
    seconds = F.col("duration_seconds")

    found = entries.where("programme is not null").groupBy("programme.ProgramTitle").agg(
        F.count_if(~F.col("commercial")).alias("airings"),
        F.sum(F.when(~F.col("commercial"), seconds)).alias("programme_seconds"),
        F.sum(F.when(F.col("commercial"), seconds)).alias("commercial_seconds"),
    )
    slots = entries.groupBy(*day, "slot").agg(
        F.max_by("programme", F.struct(*order)).alias("last"), F.sum(F.when(F.col("programme").isNull(), seconds)).alias("waiting")
    )
    earlier = Window.partitionBy(*day).orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    carried = slots.withColumn("programme", F.last("last", ignorenulls=True).over(earlier)).where("programme is not null and waiting is not null")
    none = F.lit(0).cast("bigint")
    carried = carried.select("programme.ProgramTitle", none.alias("airings"), none.alias("programme_seconds"), F.col("waiting").alias("commercial_seconds"))
    sums = found.unionByName(carried).groupBy("ProgramTitle").agg(
        *[sum_or_zero(F.col(c)).alias(c) for c in ("airings", "programme_seconds", "commercial_seconds")]
    )
    total = F.col("programme_seconds") + F.col("commercial_seconds")
    return sums.withColumn("commercial_ratio", safe_ratio(F.col("commercial_seconds"), total))
