"""Order-insensitive comparison of Spark results with DuckDB results."""
import datetime
import decimal
import glob
import math
import os

import duckdb


def duckdb_over(tables_dir: str) -> "duckdb.DuckDBPyConnection":
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6) if abs(v) < 1e6 else float(f"{v:.9e}")
    if isinstance(v, list):
        return tuple(v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalise(rows) -> list:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def same_rows(spark_rows, duck_rows) -> tuple[bool, str]:
    a, b = normalise(spark_rows), normalise(duck_rows)
    if a == b:
        return True, ""
    if len(a) != len(b):
        return False, f"row counts differ: spark {len(a)}, duckdb {len(b)}"
    for x, y in zip(a, b):
        if x != y:
            close = len(x) == len(y) and all(
                (isinstance(p, float) and isinstance(q, float) and math.isclose(p, q, rel_tol=1e-9, abs_tol=1e-9))
                or p == q
                for p, q in zip(x, y)
            )
            if not close:
                return False, f"first difference: spark {x} vs duckdb {y}"
    return True, ""
