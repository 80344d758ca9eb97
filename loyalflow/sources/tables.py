"""Typed access to the raw loyalty tables.

Each table lives as ``<tables_dir>/<name>.parquet``.  Reads use the declared
schema so Catalyst can prune columns and push filters into the Parquet scan;
``check_schema`` fails fast when a file disagrees with the declaration.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from .schemas import OUTLET_SCHEMAS, SCHEMAS

DECLARED = SCHEMAS | OUTLET_SCHEMAS


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def check_schema(stored: StructType, declared: StructType, name: str) -> None:
    have = {f.name: f.dataType for f in stored.fields}
    for f in declared.fields:
        if f.name not in have:
            raise SchemaMismatch(f"{name}: missing column {f.name}")
        if have[f.name] != f.dataType:
            raise SchemaMismatch(
                f"{name}: column {f.name} is {have[f.name].simpleString()}, declared {f.dataType.simpleString()}"
            )


def read_table(spark: SparkSession, tables_dir: str, name: str, verify: bool = False) -> DataFrame:
    """Read one raw table with its declared schema.

    With ``verify`` the file footer schema is compared first (metadata only,
    no data scan) and a mismatch raises ``SchemaMismatch``.
    """
    path = table_path(tables_dir, name)
    declared = DECLARED[name]
    if verify:
        check_schema(spark.read.parquet(path).schema, declared, name)
    return spark.read.schema(declared).parquet(path)


@dataclass
class Tables:
    """Lazily opened raw tables of one loyalty-programme load."""

    spark: SparkSession
    tables_dir: str
    verify: bool = False
    _cache: dict = field(default_factory=dict)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in DECLARED:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.tables_dir, name, self.verify)
        return self._cache[name]

    def get(self, name: str) -> DataFrame:
        return getattr(self, name)
