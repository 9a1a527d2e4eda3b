"""Comparison of DataFrame results with DuckDB results, as multisets with a tolerance on doubles."""

from __future__ import annotations

import math

import duckdb

TABLES = ["marks_and_spend", "attributions", "legacy_marks_and_spend", "experiments", "assignment_requests", "campaign_groups", "erasure_requests"]


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _key(row):
    return tuple((v is None, str(round(v, 4)) if isinstance(v, float) else str(v)) for v in row)


def same_rows(got: list[tuple], expected: list[tuple], rel: float = 1e-9) -> tuple[bool, str]:
    if len(got) != len(expected):
        return False, f"{len(got)} rows against {len(expected)}"
    a, b = sorted(got, key=_key), sorted(expected, key=_key)
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    if x is not y:
                        return False, f"{ra} != {rb}"
                elif not math.isclose(float(x), float(y), rel_tol=rel, abs_tol=1e-9):
                    return False, f"{ra} != {rb}"
            elif x != y:
                return False, f"{ra} != {rb}"
    return True, ""
