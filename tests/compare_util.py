"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import math

TABLES = ["job_sightings", "board_pages", "crawl_runs", "companies", "posting_registry",
          "fx_rates", "skill_aliases"]


def duck_rows(data_dir: str, sql: str):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, float):
        if math.isnan(v):
            return ("f", "nan")
        return ("f", float(f"{v:.9g}"))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("f", float(v))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if v is None:
        return ("n", "")
    return ("s", str(v))


def normalized(rows):
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def assert_same(spark_df, data_dir: str, sql: str):
    cols, expected = duck_rows(data_dir, sql)
    got = spark_df.select(*cols).collect()
    a, b = normalized(got), normalized(expected)
    if a != b:
        only_got = [r for r in a if r not in set(b)][:5]
        only_exp = [r for r in b if r not in set(a)][:5]
        raise AssertionError(
            f"{len(a)} rows vs {len(b)} expected\nonly in result: {only_got}\n"
            f"only in expected: {only_exp}")
