"""Member purchases and profiles, cleaned once and stored in matching buckets.

Both tables are bucketed by ``customer_id`` into the same number of files, so joins and groupings by
member read them as they lie and shuffle nothing. The walk-in card and unreadable cards have no
member and are left out, so no bucket is hot.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from .files import _matching

BUCKETS = 64
TABLES = ["profiles", "purchases"]  # in the order they are written: purchases mark a store as whole
_SETTING = "loyalflow.memberStore."


def _table(store: str, name: str) -> str:
    """Catalogue name of a store's table, the same in every session."""
    return f"member_{name}_{sha256(store.encode()).hexdigest()[:16]}"


def write(store: str, tables: dict[str, DataFrame], buckets: int = BUCKETS) -> None:
    """Write the tables of a new store. Aim for buckets of a few hundred MB."""
    for name in TABLES:
        rows = tables[name]
        order = ["customer_id", *[c for c in ("transaction_date", "valid_from") if c in rows.columns]]
        # Dealt out like the buckets first, so that each becomes one file.
        (rows.repartition(buckets, "customer_id").write.bucketBy(buckets, "customer_id").sortBy(*order)
         .option("path", f"{store}/{name}-{buckets}").saveAsTable(_table(store, name)))


def use(spark: SparkSession, tables_dir: str, store: str) -> None:
    """From now on, jobs of this session over ``tables_dir`` read members from the store. It must be written anew when the tables change."""
    spark.conf.set(_SETTING + tables_dir.rstrip("/"), store)


def disuse(spark: SparkSession, tables_dir: str) -> None:
    spark.conf.unset(_SETTING + tables_dir.rstrip("/"))


def opened(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame] | None:
    """The tables of the store that the session uses for ``tables_dir``, or None if it uses none."""
    store = spark.conf.get(_SETTING + tables_dir.rstrip("/"), None)
    return read(spark, store) if store else None


def read(spark: SparkSession, store: str) -> dict[str, DataFrame]:
    """The tables of a store, with their buckets declared, whichever session wrote them."""
    found = {}
    for name in TABLES:
        paths = [p.rsplit("/", 1)[0] for p in _matching(spark, f"{store}/{name}-*/_SUCCESS")]
        if len(paths) != 1:
            raise ValueError(f"{store} holds no whole member store")
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spark.read.parquet(paths[0]).schema)
        table = _table(store, name)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet CLUSTERED BY (customer_id) INTO {paths[0].rsplit('-', 1)[1]} BUCKETS LOCATION '{paths[0]}'")
        found[name] = spark.table(table)
    return found
