"""Row comparison helpers: multisets of rows with tolerant floats, and DuckDB runs."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter


def normalize_value(v):
    """A value in a form comparable between Spark, DuckDB and hand-written rows."""
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(normalize_value(x) for x in v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return normalize_value(v.item())
    return v


def _sort_key(row):
    """Order rows with floats rounded coarsely, so near-equal floats sort together."""
    return tuple((0, "") if x is None else
                 (1, float(f"{x:.5g}")) if isinstance(x, float) else (2, repr(x)) for x in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or a == b
    return a == b


def as_multiset(rows) -> Counter:
    return Counter(tuple(normalize_value(x) for x in r) for r in rows)


def duck_rows(data_dir: str, sql: str, tables=("raw_topic", "processed_topic", "lake_readings",
                                               "index_docs", "station_log", "sensor_series")):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def assert_same_rows(actual_rows, expected_rows):
    """Equal as multisets of rows; floats equal within a relative 1e-9."""
    a = sorted((tuple(normalize_value(x) for x in r) for r in actual_rows), key=_sort_key)
    e = sorted((tuple(normalize_value(x) for x in r) for r in expected_rows), key=_sort_key)
    if len(a) == len(e) and all(len(x) == len(y) and all(_close(p, q) for p, q in zip(x, y))
                                for x, y in zip(a, e)):
        return
    ca, ce = Counter(a), Counter(e)
    missing, extra = ce - ca, ca - ce
    raise AssertionError(
        f"{len(a)} rows vs {len(e)} expected; {sum(missing.values())} expected rows missing, "
        f"e.g. {list(missing)[:3]}; {sum(extra.values())} unexpected rows, e.g. {list(extra)[:3]}")
