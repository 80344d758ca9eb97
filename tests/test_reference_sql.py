"""Jobs against their reference SQL, run by DuckDB over the same Parquet tables."""

import datetime as dt
import decimal
import os

import duckdb
import numpy as np
import pandas as pd
import pytest

from loyalflow.plans import batch
from loyalflow.plans.reference import reference_sql
from loyalflow.sources.schemas import TABLE_NAMES

JOBS = {
    "purchase_cleaning": (batch.purchase_cleaning, ["transaction_id"]),
    "day_stage_lookup": (batch.day_stage_lookup, ["day"]),
    "daily_channel_revenue": (batch.daily_channel_revenue, ["day", "channel"]),
    "churn_label": (batch.churn_label, ["customer_id"]),
    "rfm_features": (batch.rfm_features, ["customer_id"]),
}


def duck(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLE_NAMES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _value(v):
    if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and pd.isna(v)):
        return None
    if isinstance(v, (bool, np.bool_)):
        return str(bool(v))
    if isinstance(v, (int, np.integer, float, np.floating, decimal.Decimal)):
        return f"{float(v):.6f}"
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        return v.date().isoformat() if v == v.replace(hour=0, minute=0, second=0, microsecond=0) else v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return str(v)


def normalise(df: pd.DataFrame, keys: list[str]) -> pd.DataFrame:
    out = pd.DataFrame({c: [_value(v) for v in df[c].astype(object)] for c in df.columns})
    return out.sort_values(keys).reset_index(drop=True)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, data_root, scale, name, scratch):
    tables_dir = os.path.join(data_root, scale)
    fn, keys = JOBS[name]
    kwargs = {"out_dir": scratch} if name == "purchase_cleaning" else {}
    got = fn(spark, tables_dir, **kwargs).toPandas()
    want = duck(tables_dir, reference_sql(name))
    assert list(got.columns) == list(want.columns)
    g, w = normalise(got, keys), normalise(want, keys)
    assert len(g) == len(w)
    pd.testing.assert_frame_equal(g, w, check_dtype=False)
