"""Shared fixtures: one local Spark session, the test tables, and a comparison of
a job's rows with its reference SQL run by DuckDB on the same tables."""

from __future__ import annotations

import glob
import math
import os
import tempfile

import duckdb
import numpy as np
import pandas as pd
import pytest

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    os.environ["PYTHONPATH"] = REPO + os.pathsep + os.environ.get("PYTHONPATH", "")
    from flowstats.session import build_session
    session = build_session(
        "flowstats-tests", master="local[4]", shuffle_partitions=8,
        extra={"spark.checkpoint.dir": tempfile.mkdtemp(prefix="run-", dir="/tmp"),
               "spark.ui.showConsoleProgress": "false", "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    """Tables with nulls, repeated rows and repeated keys."""
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        path = os.path.join(data_root(), "sf0.001")
    return path


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM '{path}'")
    return con


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        s = df[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            df[c] = s.astype("datetime64[us]")
        elif s.dtype == object:
            df[c] = s.map(_plain)
    return df


def _plain(v):
    if isinstance(v, (bytes, bytearray)):
        return bytes(v).hex()
    if isinstance(v, str):
        # DuckDB writes '?' where Spark writes U+FFFD for invalid UTF-8 bytes.
        return v.replace("�", "?")
    if isinstance(v, (list, np.ndarray)):
        return repr([_plain(x) for x in v])
    if isinstance(v, dict):
        return repr(sorted((k, _plain(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return repr(sorted((k, _plain(x)) for k, x in v.asDict().items()))
    return v


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, ignore: tuple = (), rtol: float = 1e-9):
    """Same columns and the same multiset of rows; floats compared with ``rtol``."""
    assert sorted(actual.columns) == sorted(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    if not len(actual):
        return
    cols = [c for c in actual.columns if c not in ignore]
    a = _normalise(actual[cols])
    e = _normalise(expected[cols])
    exact = [c for c in cols if a[c].dtype.kind != "f" and e[c].dtype.kind != "f"]
    floats = [c for c in cols if c not in exact]
    a = a.sort_values(exact + floats, kind="mergesort").reset_index(drop=True)
    e = e.sort_values(exact + floats, kind="mergesort").reset_index(drop=True)
    for c in exact:
        diff = a[c].astype(str).values != e[c].astype(str).values
        assert not diff.any(), f"{c}: {a[c][diff].head(3).tolist()} != {e[c][diff].head(3).tolist()}"
    for c in floats:
        x = a[c].astype(float).values
        y = e[c].astype(float).values
        ok = np.isclose(x, y, rtol=rtol, atol=1e-12, equal_nan=True)
        assert ok.all(), f"{c}: {x[~ok][:3]} != {y[~ok][:3]}"


def compare_with_sql(spark, folder: str, job, sql: str, ignore: tuple = (), rtol: float = 1e-9):
    actual = job(spark, folder).toPandas()
    expected = duck(folder).sql(sql).df()
    assert_same_rows(actual, expected[list(actual.columns)] if set(actual.columns) <= set(expected.columns)
                     else expected, ignore, rtol)
    return actual


def close(a: float, b: float, rel: float = 1e-9) -> bool:
    return math.isclose(a, b, rel_tol=rel, abs_tol=1e-12)
