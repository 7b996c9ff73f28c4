"""Column profiles and exact percentiles."""
from collections.abc import Sequence
from decimal import ROUND_CEILING, Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
# Text that reads entirely as a decimal number (optional sign and exponent);
# words such as "nan" and "inf" are text. Checking this first spares ``try_cast`` a failed
# parse, which is costly, for every other value.
_MAYBE_NUMBER = r"(?i)^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?\s*\z"


def number_or_null(text: Column) -> Column:
    """``try_cast(text as double)``, skipping values that cannot be numbers.
    Numbers too large for a double are text."""
    number = F.when(text.rlike(_MAYBE_NUMBER), text.try_cast("double"))
    return F.when(F.abs(number) < float("inf"), number)


def describe_columns(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of each numeric or
    text column, computed in one scan; one output row per column.

    Date, timestamp and boolean columns are skipped. For text, min and max
    are by code point and the mean and deviation use only the values that
    read as numbers. min and max are returned as text.
    """
    fields = {f.name: f.dataType for f in df.schema.fields}
    names = [c for c in (columns or df.columns) if isinstance(fields[c], (*_NUMERIC, T.StringType))]
    stats = []
    for name in names:
        c = F.col(name)
        numeric = c if isinstance(fields[name], _NUMERIC) else number_or_null(c)
        stats.append(
            F.struct(
                F.lit(name).alias("column"),
                F.count(c).alias("count"),
                F.avg(numeric).cast("double").alias("mean"),
                F.stddev_samp(numeric).cast("double").alias("stddev"),
                F.min(c).cast("string").alias("min"),
                F.max(c).cast("string").alias("max"),
            )
        )
    return df.agg(F.array(*stats).alias("_stats")).select(F.inline("_stats"))


# A sketch proposes where a rank lies by this many steps, with an error far
# below one step. Values still in question are listed once they are few.
_STEPS = 200
_ACCURACY = 2000
_FEW = 1000


def exact_percentiles(df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]) -> DataFrame:
    """Exact lower percentiles of integer columns: for each probability p the
    smallest value v with at least ``p`` of the non-NULL values ``<= v`` (for
    1..10, p=0.1 gives 1 and p=0.9 gives 9). One row per column with ``min``,
    ``p<100p>`` for each probability, and ``max``; all NULL for an empty column.

    Ranks are selected, not sorted for. Each scan sketches the values still in
    question, and the next one counts exactly how many lie below and within
    the narrow bracket that the sketch proposes, for all columns and
    probabilities at once. A scan leaves about a fiftieth of the values, so a
    few suffice at any size, and each sends one row per task to the driver: no
    column is shuffled or stored, however its values are spread.
    """
    value = {c: F.col(c).cast("bigint") for c in columns}
    whole = [F.struct(F.count(v).alias("n"), F.min(v).alias("min"), F.max(v).alias("max"), _sketch(v).alias("grid")) for v in value.values()]
    stats = dict(zip(columns, df.agg(*whole).first(), strict=True))
    open_ = {
        (c, p): _Bracket(_rank_for(p, stats[c].n), stats[c].min, stats[c].max, stats[c].n, stats[c].grid)
        for c in columns
        for p in probabilities
        if stats[c].n
    }
    searched = [(value[c], bracket) for (c, _), bracket in open_.items()]
    while narrowed := [x for x in searched if x[1].n > _FEW and x[1].low < x[1].high]:
        for (_, bracket), found in zip(narrowed, df.agg(*[b.count(v) for v, b in narrowed]).first(), strict=True):
            bracket.narrow(found)
    listed = [x for x in searched if x[1].low < x[1].high]
    if listed:
        for (_, bracket), found in zip(listed, df.agg(*[b.pick(v) for v, b in listed]).first(), strict=True):
            bracket.low = found
    rows = [(c, stats[c].min, *[open_[c, p].low if stats[c].n else None for p in probabilities], stats[c].max) for c in columns]
    names = ["min", *map(_label, probabilities), "max"]
    return df.sparkSession.createDataFrame(rows, "column string, " + ", ".join(f"{x} bigint" for x in names))


def _sketch(value: Column) -> Column:
    """Values near each of the ranks 0, n / steps, ... n."""
    # As one expression: a list would be sent to the JVM value by value.
    shares = F.expr(f"array({', '.join(f'{k / _STEPS}D' for k in range(_STEPS + 1))})")
    return F.percentile_approx(value, shares, _ACCURACY)


class _Bracket:
    """The values from ``low`` to ``high``: ``n`` of them, of which the one
    looked for is the ``rank``-th. ``start`` to ``end`` is where to look next."""

    def __init__(self, rank: int, low: int, high: int, n: int, grid: Sequence[int]):
        self.rank = rank
        self._set(low, high, n, grid)

    def _set(self, low: int, high: int, n: int, grid: Sequence[int]) -> None:
        self.low, self.high, self.n = low, high, n
        step = self.rank * _STEPS // n
        self.start = min(max(low, grid[max(step - 1, 0)]), high)
        self.end = min(max(self.start, grid[min(step + 2, _STEPS)]), high)
        if (self.start, self.end) == (low, high):  # one value fills most of it: settle that one
            self.start = self.end = min(max(low, grid[step]), high)

    def count(self, value: Column) -> Column:
        """How many values lie before the part to look at next, and in it."""
        inside = F.when(value.between(self.start, self.end), value)
        before = F.count_if((value >= self.low) & (value < self.start))
        return F.struct(before.alias("before"), F.count(inside).alias("inside"), _sketch(inside).alias("grid"))

    def narrow(self, found) -> None:
        if found.before < self.rank <= found.before + found.inside:
            self.rank -= found.before
            self._set(self.start, self.end, found.inside, found.grid)
            return
        # The sketch misled, as it does for integers that doubles cannot tell
        # apart. Its counts still exclude a part; halve what is left.
        if self.rank <= found.before:
            self.high, self.n = self.start - 1, found.before
        else:
            self.low, self.n = self.end + 1, self.n - found.before - found.inside
            self.rank -= found.before + found.inside
        self.start, self.end = self.low, (self.low + self.high) // 2

    def pick(self, value: Column) -> Column:
        """The value looked for, from a list of those few in question."""
        few = F.sort_array(F.collect_list(F.when(value.between(self.low, self.high), value)))
        return F.get(few, F.lit(self.rank - 1))


def _rank_for(probability: float, n: int) -> int:
    """ceil(p * n) in exact decimal arithmetic, at least 1."""
    return max(1, int((Decimal(str(probability)) * n).to_integral_value(ROUND_CEILING)))


def _label(p: float) -> str:
    return "p" + format(p * 100, "g").replace(".", "_")
