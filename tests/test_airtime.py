"""Jobs over airtime on a small log built here: entries past midnight and over
several hours, a title that all services air, and days without a programme."""
import datetime as dt
from collections import Counter, defaultdict

import pytest

from tessera.plans.broadcast import airtime
from tessera.plans.broadcast.core import LOG_SCHEMA

DAY = dt.date(2021, 9, 1)
# Service, day, place in the day's log, class (1 is commercial), title, start, duration.
ENTRIES = [
    (1, 0, 1, 1, "spot", "23:10:00", "00:00:30"), (1, 0, 2, 2, "news", "23:59:50", "02:00:20"), (1, 0, 3, 1, "spot", "23:59:50", "01:00:20"),
    (1, 0, 9, 1, None, "00:00:00", "00:00:00"), (1, 0, 200, 1, "spot", "10:59:59", "00:00:02"), (1, 0, 201, None, None, "11:00:00", "00:10:00"),
    (1, 0, 202, 1, "spot", "11:10:00", None), (1, 0, 300, 1, "spot", "11:20:00", "00:00:07"), (1, 1, 1, 1, "spot", "00:00:00", "00:01:00"),
    (2, 1, 1, 2, "news", "00:30:00", "00:10:00"), (2, 1, 2, 2, "news", "00:35:00", "00:10:00"), (2, 1, 3, 2, "News", "00:00:00", "05:00:00"),
    (3, 0, 1, 2, "news", "23:59:59", "00:00:01"), (3, 1, 1, 2, "news", "02:00:10", "00:10:00"), (3, 1, 1, 1, "spot", "03:00:00", "00:00:05"),
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("airtime"))
    rows = []
    for i, (service, day, place, kind, title, start, duration) in enumerate(ENTRIES):
        row = (i, service, DAY + dt.timedelta(day), place, None, None, None, kind, title, duration, start, start, None, dt.datetime(2021, 9, 3))
        rows += [row, row]  # repeated rows change nothing
    rows.append((*rows[0][:9], "00:59:00", *rows[0][10:13], dt.datetime(2021, 9, 2)))  # an older version neither
    spark.createDataFrame(rows, LOG_SCHEMA).write.parquet(f"{folder}/broadcast_logs.parquet")
    classes = [(1, "COM ", "a", "a"), (2, "PGM", "b", "b")]
    spark.createDataFrame(classes, "ProgramClassID int, ProgramClassCD string, EnglishDescription string, FrenchDescription string").write.parquet(f"{folder}/program_classes.parquet")
    return folder


def on_air(commercial):
    """Service, title and the set of seconds of each entry."""
    for service, day, _, kind, title, start, duration in ENTRIES:
        if duration and (kind == 1) == commercial:
            of = lambda text: sum(int(x) * y for x, y in zip(text.split(":"), (3600, 60, 1)))
            first = day * 86400 + of(start)
            yield service, title, set(range(first, first + of(duration)))


def test_commercial_seconds_per_clock_hour(spark, tables):
    seconds, entries = Counter(), Counter()
    for service, _, aired in on_air(True):
        hours = Counter((service, s // 3600) for s in aired)
        seconds.update(hours)
        entries.update(hours.keys())
    start = dt.datetime.combine(DAY, dt.time())
    want = {(s, start + dt.timedelta(hours=h), n, entries[s, h]) for (s, h), n in seconds.items()}
    assert set(map(tuple, airtime.commercial_seconds_per_clock_hour(spark, tables).collect())) == want


@pytest.mark.parametrize("slot", [13, 600, 1800, 100_000])
def test_simulcast_airtime(spark, tables, slot):
    aired, want = list(on_air(False)), defaultdict(lambda: [0, 0])
    for a, title, x in aired:
        for b, other, y in aired:
            if a < b and title is not None and title == other and x & y:
                want[a, b][0] += 1
                want[a, b][1] += len(x & y)
    got = airtime.simulcast_airtime(spark, tables, slot_seconds=slot).collect()
    assert {(r.service_a, r.service_b): [r.simulcasts, r.shared_seconds] for r in got} == want


@pytest.mark.parametrize("slot", [1, 2, 64, 1000])
def test_commercial_load_by_title(spark, tables, slot):
    got = airtime.commercial_load_by_title(spark, tables, slot_size=slot).collect()
    rows = {r.ProgramTitle: tuple(r)[1:4] for r in got}
    assert rows == {"news": (5, 7220 + 600 + 600 + 1 + 600, 3620 + 2 + 5), None: (1, 600, 7), "News": (1, 18000, 0)}
