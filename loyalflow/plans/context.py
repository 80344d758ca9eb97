"""Shared building blocks of one job run over a table folder.

Each property builds its DataFrame once per run; plans stay lazy so Catalyst
prunes the columns and pushes date filters into the Parquet scans.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ..operators import cleaning, enrich, promos, quality
from ..session import stored
from ..sources import member_store
from ..sources.tables import Tables


MEMBER_COLUMNS = ["transaction_id", "customer_id", "transaction_date", "order_value", "items_ordered", "channel"]


class RunContext:
    def __init__(self, spark: SparkSession, tables_dir: str, verify: bool = False):
        self.spark = spark
        self.tables = Tables(spark, tables_dir, verify)
        self._kept: DataFrame | None = None

    @cached_property
    def current(self) -> DataFrame:
        """Current normalised profile per member."""
        return cleaning.member_current_profile(self.tables.loyalty_members)

    @cached_property
    def store(self) -> dict[str, DataFrame] | None:
        """Cleaned tables of members in matching buckets, if the session uses a member store for these tables."""
        return member_store.opened(self.spark, self.tables.tables_dir)

    @cached_property
    def intervals(self) -> DataFrame:
        """Profile validity intervals (profile in force on any day)."""
        if self.store:
            return self.store["profiles"]
        return cleaning.profile_intervals(self.tables.loyalty_members)

    @cached_property
    def cleaned(self) -> DataFrame:
        """One row per transaction with validity and membership flags."""
        return cleaning.purchase_cleaning(self.tables.purchases, self.tables.loyalty_members, self.current)

    @property
    def member_rows(self) -> DataFrame:
        if self.store:
            return self.store["purchases"]
        if self._kept is not None:
            return self._kept
        return cleaning.member_purchases(self.cleaned)

    def keep_member_rows(self) -> None:
        """Clean member purchases once, for a job that reads them several times; each reading would clean the whole feed again."""
        if not self.store and self._kept is None:
            self._kept = stored(self.member_rows.select(MEMBER_COLUMNS))

    @property
    def valid_rows(self) -> DataFrame:
        return cleaning.valid_purchases(self.cleaned)

    @cached_property
    def day_stage(self) -> DataFrame:
        return enrich.day_stage_lookup(self.tables.power_cut_periods)

    @cached_property
    def catalog(self) -> DataFrame:
        return cleaning.promo_catalog_clean(self.tables.promotions)

    @cached_property
    def pairs(self) -> DataFrame:
        """Eligible (member purchase, promo) pairs."""
        return promos.promo_eligibility_pairs(self.member_rows, self.catalog)

    @cached_property
    def known_redemptions(self) -> DataFrame:
        return quality.known_redemptions(self.tables.promo_redemptions, self.tables.promotions)

    def profile_at(self, as_of) -> DataFrame:
        return cleaning.profile_at(self.tables.loyalty_members, as_of)
