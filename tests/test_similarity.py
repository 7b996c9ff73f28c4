"""Similar texts and paths through the site against plain Python versions."""
import datetime as dt
import random
from collections import Counter

import numpy as np
from tessera.plans.weblogs import paths


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def web_log(spark, folder, days):
    """Made-up visits: a hot host, few URLs, one that nothing leads on from."""
    pick, rows = random.Random(8), []
    for day in range(days):
        for _ in range(400):
            host = pick.choice(["hot"] * 3 + [f"h{pick.randrange(80)}"])
            time, url = 1651363200 + day * 86400 + pick.randrange(86400), pick.choice("aabcdefg")
            rows.append((len(rows), dt.date(2022, 5, 1 + day), f"{host}\t-\t{time}\tGET\t/{url}\t200\t5"))
    rows.append((len(rows), dt.date(2022, 5, 1), "alone\t-\t1651363200\tGET\t/end\t200\t5"))
    spark.createDataFrame(rows, "line_id long, log_day date, line string").write.parquet(f"{folder}/web_log_lines.parquet")
    return rows


def test_url_importance_matches_a_dense_computation(spark, scratch):
    web_log(spark, scratch, 2)
    ways = paths.url_transitions(spark, scratch).collect()
    got = {r.url: r.importance for r in paths.url_importance(spark, scratch).collect()}
    urls = sorted(got)
    assert "/end" in urls and len(urls) == 8
    follow = np.full((len(urls), len(urls)), 1 / len(urls))
    for url in {r.from_url for r in ways}:
        follow[urls.index(url)] = 0
    for r in ways:
        follow[urls.index(r.from_url), urls.index(r.to_url)] = r.share
    exact = np.full(len(urls), 1 / len(urls))
    for _ in range(300):
        exact = 0.15 / len(urls) + 0.85 * exact @ follow
    assert abs(sum(got.values()) - 1) < 1e-9
    assert all(abs(got[u] - x) <= 0.01 * x for u, x in zip(urls, exact))


def test_distinct_hosts_of_any_period_come_from_stored_days(spark, scratch):
    rows = web_log(spark, scratch, 4)
    hosts = {}
    for _, day, line in rows:
        hosts.setdefault(day, set()).add(line.split("\t")[0])
    days = sorted(hosts)
    want = {(a, b): len(set().union(*(hosts[d] for d in days if a <= d <= b))) for a in days for b in days if a <= b}
    state = f"{scratch}/state"
    for _ in range(2):  # the second run finds all days stored
        got = {(r.first_day, r.last_day): r.hosts for r in paths.distinct_hosts_any_period(spark, scratch, state).collect()}
        assert got.keys() == want.keys() and all(abs(got[k] - n) <= 0.05 * n for k, n in want.items())
    # Without the log's lines, the summaries still answer.
    later = f"{scratch}/later"
    spark.createDataFrame([(1, dt.date(2022, 5, 9), "new\t-\t1652054400\tGET\t/a\t200\t5")], "line_id long, log_day date, line string").write.parquet(f"{later}/web_log_lines.parquet")
    got = Counter(r.last_day for r in paths.distinct_hosts_any_period(spark, later, state).collect())
    assert got[dt.date(2022, 5, 9)] == 5
