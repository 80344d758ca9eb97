import pytest

from loyalflow.plans import batch
from loyalflow.sources import member_store


def test_jobs_give_the_same_from_a_member_store_without_shuffling(spark, sf001, scratch):
    jobs = [batch.purchase_member_enrich, batch.rfm_features, batch.churn_label]
    usual = [job(spark, sf001).collect() for job in jobs]
    report = {r.table_name: r for r in batch.member_store_build(spark, sf001, f"{scratch}/store", buckets=8).collect()}
    assert report["purchases"].rows == len(usual[0]) and report["purchases"].buckets == report["profiles"].buckets == 8
    assert report["purchases"].largest_bucket < report["purchases"].rows / 4

    for name in member_store.TABLES:  # as in a session that did not write the store
        spark.sql(f"DROP TABLE {member_store._table(f'{scratch}/store', name)}")
    small = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    member_store.use(spark, sf001, f"{scratch}/store")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for job, expected in zip(jobs, usual):
            assert sorted(job(spark, sf001).collect(), key=str) == sorted(expected, key=str)
        plan = batch.purchase_member_enrich(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Exchange" not in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", small)
        member_store.disuse(spark, sf001)


def test_missing_store_is_an_error(spark, scratch):
    with pytest.raises(ValueError):
        member_store.read(spark, f"{scratch}/none")
