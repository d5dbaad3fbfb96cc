"""Compare a Spark result with a DuckDB result of the same statement.

Used by the test suite: rows are compared as multisets after rounding
floating values, so the comparison does not depend on row order or on
partitioning.
"""

from __future__ import annotations

import datetime as dt
import math
import os

TABLES = ["shot_data", "raw_zone_shots", "telemetry", "peripherals", "shot_changes", "labelled_shots",
          "model_store", "result_log", "replica_log"]


def duckdb_connection(data_dir: str):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "asDict"):
        v = v.asDict()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple((k, _norm(x)) for k, x in sorted(v.items()))
    return v


def _split(row):
    """(exact part, floating part) of a row; floats are compared with a tolerance."""
    exact, floats = [], []
    for v in row:
        if isinstance(v, float):
            exact.append("<f>")
            floats.append(v)
        else:
            exact.append(v)
            floats.append(None)
    return tuple(exact), floats


def _close(a, b, rel):
    for x, y in zip(a, b):
        if x is None and y is None:
            continue
        if (x is None) != (y is None):
            return False
        if not math.isclose(x, y, rel_tol=rel, abs_tol=rel):
            return False
    return True


def same_rows(got_rows, want_rows, rel: float = 1e-7) -> tuple[bool, str]:
    """Multiset equality of two row lists, floats within a relative tolerance."""
    got = [_norm(tuple(r)) for r in got_rows]
    want = [_norm(tuple(r)) for r in want_rows]
    if len(got) != len(want):
        return False, f"{len(got)} rows against {len(want)}"
    groups = {}
    for r in want:
        e, f = _split(r)
        groups.setdefault(e, []).append(f)
    for r in got:
        e, f = _split(r)
        cands = groups.get(e)
        if not cands:
            return False, f"unexpected row {r}"
        for i, c in enumerate(cands):
            if _close(f, c, rel):
                cands.pop(i)
                break
        else:
            return False, f"row {r} differs from {e} with floats {cands[:2]}"
    return True, f"{len(got)} rows match"


def compare(spark_df, con, sql: str, rel: float = 1e-7) -> tuple[bool, str]:
    """True when the Spark frame and the SQL result hold the same rows."""
    return same_rows(spark_df.collect(), con.execute(sql).fetchall(), rel)
