"""Helpers comparing Spark results with DuckDB statements over the same Parquet tables."""

from __future__ import annotations

import math
import os
from datetime import date, datetime


def sf_dir(sf: str = "0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], f"sf{sf}")


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        r = round(v, 6)
        return 0.0 if r == 0 else r
    if isinstance(v, datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, date):
        return v.isoformat()
    if isinstance(v, bool):
        return int(v)
    return v


def normalized_rows(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda t: tuple((x is None, str(type(x)), x if x is not None else 0) for x in t))


def same_rows(got: list[tuple], expected: list[tuple]) -> bool:
    """Whether normalized rows agree; numbers on either side of a rounding step may differ by that step."""
    def same(a, b) -> bool:
        return abs(a - b) < 1.5e-6 if isinstance(a, float) and isinstance(b, float) else a == b
    return len(got) == len(expected) and all(
        len(g) == len(e) and all(map(same, g, e)) for g, e in zip(got, expected, strict=True))


def duck_rows(sql: str, base: str, tables=("subscriber_accounts", "scoring_requests", "churn_predictions",
                                           "feature_manifest", "locale_values", "cancellations")):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, res.fetchall()
