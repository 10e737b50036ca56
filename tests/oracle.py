"""Compare a Spark result with independent DuckDB SQL over the same Parquet feeds."""

from __future__ import annotations

import decimal
import math
import os

import duckdb
import pandas as pd

FEEDS = ["assets", "exchange_rates", "daily_rates", "users", "journals", "transfers",
         "ledger_entries", "operations", "card_transactions", "app_events", "identity_links",
         "external_records", "conversations", "payment_invitations", "risk_records", "case_feedback", "acquisition_records"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in FEEDS:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm_value(v):
    import datetime as dt
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None and hasattr(v, "astimezone"):
        import datetime as dt
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)) or (hasattr(v, "tolist") and not isinstance(v, str)):
        items = [_norm_value(x) for x in (v.tolist() if hasattr(v, "tolist") else v)]
        return tuple(sorted(items, key=lambda x: (x is None, str(x))))
    if hasattr(v, "item") and not isinstance(v, str):
        return _norm_value(v.item())
    return v


def _rows(records: list[dict], cols: list[str]) -> list[tuple]:
    out = [tuple(_norm_value(r[c]) for c in cols) for r in records]
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def _close(a, b, rel=1e-6, abs_=2e-4) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
        except (TypeError, ValueError):
            return False
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def compare(spark_df, con: duckdb.DuckDBPyConnection, sql: str, max_report: int = 5) -> list[str]:
    """Return a list of differences (empty when the results agree as bags of rows)."""
    cols = spark_df.columns
    spark_rows = [r.asDict(recursive=True) for r in spark_df.collect()]
    duck_df = con.execute(sql).fetchdf()
    problems = []
    missing = [c for c in cols if c not in duck_df.columns]
    if missing:
        return [f"columns missing in SQL result: {missing}"]
    duck_rows = duck_df[cols].to_dict("records")
    a, b = _rows(spark_rows, cols), _rows(duck_rows, cols)
    if len(a) != len(b):
        problems.append(f"row count spark={len(a)} sql={len(b)}")
    bad = 0
    for x, y in zip(a, b):
        if not all(_close(p, q) for p, q in zip(x, y)):
            bad += 1
            if bad <= max_report:
                problems.append(f"spark={x}\n   sql={y}")
    if bad:
        problems.append(f"{bad} differing rows of {len(a)}")
    return problems
