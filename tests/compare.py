"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import math

import pandas as pd


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6) if abs(v) < 1e12 else float(f"{v:.9e}")
    if isinstance(v, pd.Timestamp):
        v = v.tz_convert("UTC").tz_localize(None) if v.tzinfo is not None else v
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        from datetime import timezone

        return v.astimezone(timezone.utc).replace(tzinfo=None)
    if hasattr(v, "item"):
        return _norm_value(v.item())
    if isinstance(v, (list, tuple)):
        return tuple(_norm_value(x) for x in v)
    return v


def rows_of(records: list, columns: list[str]) -> list[tuple]:
    out = [tuple(_norm_value(r[c]) for c in columns) for r in records]
    return sorted(out, key=lambda t: tuple((x is None, str(type(x)), x if x is not None else 0) for x in t))


def spark_rows(df, columns: list[str]) -> list[tuple]:
    return rows_of([r.asDict() for r in df.select(*columns).collect()], columns)


def duck_rows(con, sql: str, columns: list[str]) -> list[tuple]:
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    recs = [dict(zip(names, r)) for r in res.fetchall()]
    return rows_of(recs, columns)


def assert_same(left: list[tuple], right: list[tuple], label: str = "") -> None:
    assert len(left) == len(right), f"{label}: {len(left)} rows vs {len(right)} rows"
    for a, b in zip(left, right):
        if a != b:
            close = all(
                (x == y) or (isinstance(x, float) and isinstance(y, float) and math.isclose(x, y, rel_tol=1e-6, abs_tol=1e-6))
                for x, y in zip(a, b)
            )
            assert close, f"{label}: first difference {a} vs {b}"
