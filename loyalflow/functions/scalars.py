"""Column-level building blocks shared by every job.

All helpers return `pyspark.sql.Column` expressions, so they stay inside
whole-stage codegen and never ship rows to Python.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42

# Canonical spellings of the categorical member and purchase attributes.
PROVINCES = (
    "Eastern Cape", "Free State", "Gauteng", "KwaZulu-Natal", "Limpopo",
    "Mpumalanga", "North West", "Northern Cape", "Western Cape",
)
AGE_GROUPS = ("18-25", "26-35", "36-50", "50+")
GENDERS = ("Female", "Male", "Prefer not to say")
TIERS = ("Bronze", "Silver", "Gold")
CHANNELS = ("In-store", "App", "Drive-thru")
PROMO_TYPES = ("Discount", "BOGOF", "Freebie")
PROMO_CHANNELS = ("All",) + CHANNELS

WALK_IN_CARD = "C00000"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def keyed_uniform(tag: str, *key_parts: str | Column, seed: int = DEFAULT_SEED) -> Column:
    """Uniform number in [0, 1) keyed by data, not by partitioning.

    MD5 of ``seed|tag|k1|k2...``; the first 8 hex digits read as an unsigned
    integer divided by 2**32.  Re-running on re-partitioned input gives the
    same value for the same key.
    """
    parts: list[Column] = [F.lit(f"{seed}|{tag}")]
    for p in key_parts:
        parts.append(_col(p).cast("string"))
    digest = F.md5(F.concat_ws("|", *parts))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(4294967296.0)


def format_id(prefix: str, n: str | Column, width: int) -> Column:
    """``prefix`` plus the number zero-padded to at least ``width`` digits (never truncated)."""
    return F.format_string(f"{prefix}%0{width}d", _col(n).cast("long"))


def canonical(c: str | Column, values: Sequence[str], hyphen_fold: bool = False) -> Column:
    """Trim and match ignoring case against ``values``; unmatched or null gives null."""
    key = F.lower(F.trim(_col(c)))
    if hyphen_fold:
        key = F.regexp_replace(key, "‐", "-")
    pairs: list[Column] = []
    for v in values:
        pairs += [F.lit(v.lower()), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), key)


def day_name(d: str | Column) -> Column:
    """Full English day name with a capital first letter (Monday..Sunday)."""
    return F.date_format(_col(d), "EEEE")


def is_weekend(d: str | Column) -> Column:
    """True on Saturday and Sunday (``weekday`` counts Monday as 0)."""
    return F.weekday(_col(d)) >= 5


def clamp_int(x: str | Column, lo: int) -> Column:
    """Raise an integer to at least ``lo``; null stays null (``greatest`` alone would hide it)."""
    xc = _col(x)
    return F.when(xc.isNotNull(), F.greatest(xc, F.lit(lo)))


def clamp_decimal(x: str | Column, lo: str, hi: str) -> Column:
    """Round a money value half-up to cents and hold it within ``lo..hi``."""
    xc = _col(x)
    r = F.round(xc, 2).cast("decimal(12,2)")
    return F.when(
        xc.isNotNull(),
        F.greatest(F.lit(lo).cast("decimal(12,2)"), F.least(r, F.lit(hi).cast("decimal(12,2)"))),
    )


def discounted_value(value: str | Column, promo_type: str | Column, pct: str | Column, factor: str = "1") -> Column:
    """Basket value after a promo: only ``Discount`` takes off ``pct`` percent. ``factor`` scales the basket.

    Decimal arithmetic, rounded once, half away from zero; a Discount with a
    null percent gives null.
    """
    full = F.lit(100).cast("decimal(5,2)")
    left = F.when(_col(promo_type) == "Discount", full - _col(pct).cast("decimal(5,2)")).otherwise(full)
    scaled = _col(value).cast("decimal(12,2)") * left * F.lit(factor).cast("decimal(4,2)") * F.lit("0.01").cast("decimal(3,2)")
    return F.round(scaled, 2).cast("decimal(12,2)")


def category_lookup(c: str | Column, mapping: Mapping[str, object], default=None) -> Column:
    """Map a category to a value; unknown keys give ``default`` or fail the task when no default."""
    pairs: list[Column] = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    looked = F.try_element_at(F.create_map(*pairs), _col(c))
    if default is None:
        return F.coalesce(looked, F.raise_error(F.concat(F.lit("unknown category: "), _col(c).cast("string"))))
    return F.coalesce(looked, F.lit(default))


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """Double ratio, null when the denominator is zero or null."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))
