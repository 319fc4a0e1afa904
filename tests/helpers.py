"""Comparison helpers for tests."""

from __future__ import annotations

from pathlib import Path

import duckdb
import pandas as pd

import hitparade

PLANS = Path(hitparade.__file__).resolve().parent / "plans"
PLAY_TABLES = ("play_archive", "play_messages", "resumed_messages", "peak_state")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with the play tables of ``tables_dir`` registered as views under their names."""
    con = duckdb.connect()
    for name in PLAY_TABLES:
        path = Path(tables_dir) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def expected_sql(name: str) -> str:
    return (PLANS / f"{name}.sql").read_text()


def _canonical(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    rows = []
    for rec in df[columns].itertuples(index=False, name=None):
        rows.append(tuple(None if (v is None or v is pd.NA or (isinstance(v, float) and pd.isna(v))) else v for v in rec))
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, columns: list[str] | None = None) -> None:
    """Equal as multisets of rows over ``columns`` (default: the actual frame's columns)."""
    columns = columns or list(actual.columns)
    a = _canonical(actual, columns)
    b = _canonical(expected, columns)
    assert len(a) == len(b), f"{len(a)} rows, expected {len(b)}"
    diff = [(x, y) for x, y in zip(a, b) if x != y]
    assert not diff, f"first differences: {diff[:5]}"
