"""Compare a Spark result with a DuckDB reference query over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = (
    "site_events",
    "category_tree",
    "item_properties_part1",
    "item_properties_part2",
    "pages",
)


def duckdb_frame(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None).value if v.tzinfo else v.value
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return pd.Timestamp(v).value
    if isinstance(v, (bool,)):
        return bool(v)
    try:
        import numpy as np

        if isinstance(v, np.generic):
            return _norm_value(v.item())
    except ImportError:
        pass
    return v


def normalized_rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    rows = []
    for rec in df[columns].itertuples(index=False, name=None):
        rows.append(tuple(_norm_value(None if (not isinstance(v, str) and pd.isna(v)) else v) if not isinstance(v, (list, dict)) else v for v in rec))
    return sorted(rows, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_same_rows(spark_df, folder: str, sql: str, ignore: tuple[str, ...] = ()) -> None:
    """Bag equality of a Spark DataFrame and a DuckDB query, by column name."""
    left = spark_df.toPandas()
    right = duckdb_frame(folder, sql)
    columns = [c for c in spark_df.columns if c not in ignore]
    missing = [c for c in columns if c not in right.columns]
    assert not missing, f"reference lacks columns {missing}"
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs reference {len(right)}"
    a = normalized_rows(left, columns)
    b = normalized_rows(right, columns)
    for i, (x, y) in enumerate(zip(a, b)):
        assert x == y, f"first differing row {i}:\n spark     {x}\n reference {y}"
