"""Helpers shared by the tests: dataset folders, a DuckDB runner and row comparison.

The folder holding the ``sf0.001``, ``sf0.01`` and ``sf0.1`` datasets comes from
the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = [
    "edge_lines",
    "graph_files",
    "triple_lines",
    "graphdl_statements",
    "link_lines",
    "graphml_elements",
    "graph_sweeps",
    "layout_checkpoints",
]


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def dataset(name: str) -> str:
    return os.path.join(data_dir(), name)


def run_duckdb(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)) and v and isinstance(v[0], tuple) and len(v[0]) == 2:
        return tuple(sorted((k, _norm(x)) for k, x in v))
    if hasattr(v, "item"):
        return v.item()
    return v


def _rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((x is None, "" if x is None else (round(x, 6) if isinstance(x, float) else str(x))) for x in row)


def assert_same_rows(spark_df, expected: pd.DataFrame, rel: float = 1e-9, abs_tol: float = 1e-9) -> None:
    """Spark result equals the expected rows as a multiset, floats within tolerance."""
    got = spark_df.toPandas()
    cols = list(expected.columns)
    assert list(got.columns) == cols, (list(got.columns), cols)
    a = sorted(_rows(got, cols), key=_key)
    b = sorted(_rows(expected, cols), key=_key)
    assert len(a) == len(b), (len(a), len(b))
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, (float, int)):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=abs_tol), (ra, rb)
            elif isinstance(y, float) and isinstance(x, int):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=abs_tol), (ra, rb)
            else:
                assert x == y, (ra, rb)
