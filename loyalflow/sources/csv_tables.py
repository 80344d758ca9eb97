"""Load the programme from four CSV files: customers, transactions, promotions and promo_redemptions.

Columns are found by their header names, in any order. ``load_csv_tables`` writes typed tables
and describes them; ``programme_tables`` turns them into the folder that every job reads.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructType

from .files import CSV_READ_OPTIONS
from .schemas import SCHEMAS
from .tables import SchemaMismatch, table_path

CSV_SCHEMAS: dict[str, StructType] = {
    "customers": StructType(SCHEMAS["loyalty_members"].fields[:7]),
    "transactions": StructType(SCHEMAS["purchases"].fields[:9]),
    "promotions": SCHEMAS["promotions"],
    "promo_redemptions": SCHEMAS["promo_redemptions"],
}
_WIDE = DecimalType(38, 18)  # read decimals so, to notice digits that the declared type would drop


def read_by_header(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV file, or a folder of them with one header, into ``schema`` by column name.

    A missing, unknown or repeated name raises ``SchemaMismatch`` at once. A value that does not
    fit its type, or a file whose header differs from the first one's, fails the reading job.
    """
    reader = spark.read.options(**CSV_READ_OPTIONS)
    header = reader.csv(path).columns
    if sorted(header) != sorted(schema.fieldNames()):
        raise SchemaMismatch(f"{path}: the header is {header}, expected the names {schema.fieldNames()}")
    stored = StructType()
    for name in header:
        kind = schema[name].dataType
        stored.add(name, _WIDE if isinstance(kind, DecimalType) else kind)
    rows = reader.option("mode", "FAILFAST").option("enforceSchema", "false").schema(stored).csv(path)

    def typed(field):
        value = F.col(field.name)
        if not isinstance(field.dataType, DecimalType):
            return value
        cast = value.cast(field.dataType)
        wrong = F.raise_error(F.concat(F.lit(f"{field.name} has too many digits: "), value.cast("string")))
        return F.when(value.isNull() | (value == cast), cast).otherwise(wrong.cast(field.dataType)).alias(field.name)

    return rows.select(*[typed(f) for f in schema.fields])


def describe(df: DataFrame, name: str) -> DataFrame:
    """Rows, nulls, distinct values and extremes (as text) of each column.

    Each column is counted by value on its own. Distinct counts of all columns in one aggregation would copy every row
    once for each of them.
    """
    def column(c: str) -> DataFrame:
        value, rows = F.col("value"), F.coalesce(F.sum("n"), F.lit(0))
        return df.groupBy(F.col(c).alias("value")).agg(F.count("*").alias("n")).agg(
            rows.alias("rows"), F.coalesce(F.sum(F.when(value.isNull(), F.col("n"))), F.lit(0)).alias("nulls"), F.count("value").alias("distinct_values"),
            F.min("value").cast("string").alias("min_value"), F.max("value").cast("string").alias("max_value"),
        ).select(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"), "*")

    return reduce(DataFrame.unionByName, [column(c) for c in df.columns])


def load_csv_tables(spark: SparkSession, csv_dir: str, out_dir: str) -> DataFrame:
    """Check all four headers, write ``<out_dir>/<name>.parquet`` for each file and describe the tables."""
    tables = {name: read_by_header(spark, f"{csv_dir}/{name}.csv", schema) for name, schema in CSV_SCHEMAS.items()}
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(table_path(out_dir, name))
    return reduce(DataFrame.unionByName, [describe(spark.read.parquet(table_path(out_dir, n)), n) for n in tables])


def programme_tables(spark: SparkSession, typed_dir: str, out_dir: str) -> None:
    """Write the folder of programme tables that the jobs read, from loaded CSV tables.

    The files hold one profile per member, without an exit, and one row per purchase. A profile
    counts from the day of joining and a purchase as loaded the next day. Each day's power-cut
    stage is the one most purchases recorded. No campaign has randomised arms.
    """
    t = {name: spark.read.parquet(table_path(typed_dir, name)) for name in CSV_SCHEMAS}
    stages = t["transactions"].where("transaction_date is not null").groupBy("transaction_date").agg(
        F.mode("loadshedding_stage", True).alias("stage")).where("stage > 0")
    out = {
        "loyalty_members": t["customers"].select("*", F.lit(None).alias("exit_date"), F.coalesce("join_date", F.lit("1970-01-01").cast("date")).alias("updated_at")),
        "purchases": t["transactions"].withColumn("loaded_at", F.date_add("transaction_date", 1)),
        "promotions": t["promotions"],
        "promo_redemptions": t["promo_redemptions"],
        "power_cut_periods": stages.select(F.lit(1).alias("priority"), F.col("transaction_date").alias("start_date"), F.col("transaction_date").alias("end_date"), "stage"),
        "promo_exposures": spark.createDataFrame([], SCHEMAS["promo_exposures"]),
    }
    for name, df in out.items():
        df.select(*[F.col(f.name).cast(f.dataType) for f in SCHEMAS[name].fields]).write.mode("overwrite").parquet(table_path(out_dir, name))
