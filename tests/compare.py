"""Compare a Spark result with the reference SQL run on DuckDB, as bags of rows."""

from __future__ import annotations

import datetime
import math
import os
from collections import Counter

import duckdb

INPUT_TABLES = (
    "charge_detail", "charge_corrections", "or_diagnostic", "cdm_prefixed", "cdm_master", "modality_map", "pat_map",
    "dept_map", "report_map_modality", "report_map_cdm", "volume_history",
)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in INPUT_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, (datetime.date, datetime.datetime)):
        return v.isoformat()[:10]
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return int(v)
    return v


def spark_bag(df) -> Counter:
    return Counter(tuple(_norm(x) for x in row) for row in df.collect())


def sql_bag(con, sql: str) -> Counter:
    return Counter(tuple(_norm(x) for x in row) for row in con.execute(sql).fetchall())


def assert_same_bag(spark_df, con, sql: str, columns=None):
    expected_cols = [d[0] for d in con.execute(sql).description]
    cols = columns or spark_df.columns
    assert list(cols) == expected_cols, (list(cols), expected_cols)
    got = spark_bag(spark_df.select(*cols))
    want = sql_bag(con, sql)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:3]}"
    )
