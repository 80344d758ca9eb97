import hashlib

from pyspark.sql import functions as F
from loyalflow.sources import files
from loyalflow.sources.schemas import SCHEMAS


def test_csv_round_trip_keeps_awkward_values(spark, scratch):
    # made-up rows with commas, quotes, line breaks, padding and nulls
    rows = [("T1", " C1 ", None, "12.30", 1, 'In-store, "north"', "Mon\nday", True, 0, None),
            ("T2", None, None, None, None, None, None, None, None, None)]
    schema = SCHEMAS["purchases"]
    df = spark.createDataFrame(rows, "transaction_id string, customer_id string, transaction_date date, v string, "
                               "items_ordered int, channel string, day_of_week string, is_weekend boolean, "
                               "loadshedding_stage int, loaded_at timestamp_ntz")
    df = df.withColumn("order_value", F.col("v").cast("decimal(12,2)")).select(*schema.fieldNames())
    path = f"{scratch}/export"
    files.write_csv(df, path)
    files.write_csv(df, path)
    back = files.read_csv(spark, path, schema)
    assert sorted(back.collect()) == sorted(df.collect())
