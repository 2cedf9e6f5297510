"""Order-insensitive comparison of a Spark result with DuckDB rows over the same tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from pathlib import Path

import duckdb


def duck_connection(table_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(Path(table_dir).glob("*.parquet")):
        con.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    try:
        import numpy as np

        if isinstance(v, np.ndarray):
            return tuple(_norm(x, digits) for x in v.tolist())
    except ImportError:
        pass
    return v


def normalise_rows(rows, digits: int = 12) -> list[tuple]:
    return [tuple(_norm(v, digits) for v in row) for row in rows]


def _split(row):
    exact = tuple(v if not isinstance(v, float) else "<f>" for v in row)
    floats = tuple(v for v in row if isinstance(v, float))
    return exact, floats


def _close(a: tuple, b: tuple, rel: float) -> bool:
    return len(a) == len(b) and all(abs(x - y) <= rel * max(1.0, abs(x), abs(y)) for x, y in zip(a, b))


def same_rows(got: list[tuple], want: list[tuple], rel: float = 1e-9) -> tuple[bool, str]:
    """Multiset equality; floating-point fields agree within a relative tolerance."""
    if Counter(got) == Counter(want):
        return True, f"{len(got)} rows agree"
    if len(got) != len(want):
        return False, f"{len(got)} rows vs {len(want)} expected; unexpected {list((Counter(got) - Counter(want)).items())[:3]}; missing {list((Counter(want) - Counter(got)).items())[:3]}"
    groups: dict = {}
    for r in got:
        e, f = _split(r)
        groups.setdefault(e, [[], []])[0].append(f)
    for r in want:
        e, f = _split(r)
        groups.setdefault(e, [[], []])[1].append(f)
    for key, (g, w) in groups.items():
        if len(g) != len(w):
            return False, f"rows {key}: {len(g)} vs {len(w)} expected"
        for a, b in zip(sorted(g, key=lambda t: tuple((x is None, x or 0) for x in t)),
                        sorted(w, key=lambda t: tuple((x is None, x or 0) for x in t))):
            if not _close(tuple(x for x in a), tuple(x for x in b), rel):
                return False, f"rows {key}: values {a} vs {b}"
    return True, f"{len(got)} rows agree within tolerance"


def spark_rows(df):
    """Rows of a Spark result with timestamps as naive UTC values."""
    session_tz = df.sparkSession.conf.get("spark.sql.session.timeZone")
    out = []
    for r in df.collect():
        row = []
        for v in r:
            if isinstance(v, dt.datetime) and v.tzinfo is None:
                try:
                    from zoneinfo import ZoneInfo

                    v = v.replace(tzinfo=ZoneInfo(session_tz))
                except Exception:
                    pass
            row.append(v)
        out.append(tuple(row))
    return out


def compare(df, con, sql: str, rel: float = 1e-9) -> tuple[bool, str]:
    """True when the multisets of rows agree, with a short explanation otherwise."""
    got = normalise_rows(spark_rows(df))
    expected_rel = con.execute(sql)
    names = [d[0] for d in expected_rel.description]
    want = normalise_rows(expected_rel.fetchall())
    if list(df.columns) != names:
        return False, f"columns differ: {df.columns} vs {names}"
    return same_rows(got, want, rel)
