"""Compare a Spark DataFrame with DuckDB running reference SQL over the same Parquet tables."""

import datetime as dt
import math

import duckdb
import pandas as pd

TABLES = ["usage_log", "item_groups", "group_catalog", "grade_rules", "user_grades", "user_segments",
          "exclusions", "prior_item_factors", "prior_user_factors"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{root}/{t}.parquet'")
    return con


def _cell(v, digits=None):
    if v is None or v is pd.NA or v is pd.NaT:
        return "None"
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        v = pd.Timestamp(v)
    if isinstance(v, pd.Timestamp):
        return str(v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v)
    if isinstance(v, float):
        if math.isnan(v):
            return "None"
        if v.is_integer() and abs(v) < 2**53:
            return str(int(v))
        return repr(round(v, digits)) if digits else repr(v)
    if hasattr(v, "__len__") and not isinstance(v, str):
        return str(tuple(v))
    return str(v)


def rows(df: pd.DataFrame, digits=None) -> list:
    out = [tuple(_cell(v, digits) for v in r) for r in df.itertuples(index=False, name=None)]
    return sorted(out)


def assert_same(spark_df, con, sql: str, digits=None):
    got = spark_df.toPandas()
    exp = con.execute(sql).df()
    assert list(got.columns) == list(exp.columns)
    g, e = rows(got, digits), rows(exp, digits)
    assert len(g) == len(e), (len(g), len(e))
    assert g == e
