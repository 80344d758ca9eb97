"""Releasing models by their results, and publishing weeks from saved models."""

import datetime as dt

import pytest

from loyalflow.plans import modeling

D = dt.date


def test_missed_weeks_are_published_from_saved_models(spark, sf001, scratch):
    weeks = [D(2024, 11, 4), D(2024, 12, 30)]
    first = {(r.as_of, r.customer_id): tuple(r) for r in modeling.weekly_catch_up_run(spark, sf001, run_dates=weeks, out_dir=scratch).collect()}
    assert {k[0] for k in first} == set(weeks)
    assert all(0 <= r[2] <= 1 and 0 <= r[3] <= 1 for r in first.values())
    saved = {"model_dir": f"{scratch}/models/churn_2024-10-28", "uplift_dir": f"{scratch}/models/uplift_2024-10-28"}
    again = modeling.weekly_catch_up_run(spark, sf001, run_dates=weeks[1:], out_dir=scratch, **saved).collect()
    assert len(again) == sum(k[0] == weeks[1] for k in first)
    for r in again:
        old = first[r.as_of, r.customer_id]
        assert r[2:4] == pytest.approx(old[2:4], abs=1e-9) and r.recommended_action == old[4]
    assert modeling.read_published(spark, scratch).where("run_date = '2024-11-04'").count() == sum(k[0] == weeks[0] for k in first)
    with pytest.raises(Exception, match="feature_list"):
        modeling.weekly_scoring_run(spark, sf001, weeks[0], out_dir=scratch, model_dir=saved["model_dir"], uplift_dir=f"{scratch}/none")
