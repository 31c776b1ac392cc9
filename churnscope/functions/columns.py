"""Column expressions: parsing, encoding, binning, tiers, hashing and formatting.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnscope import spec

# A plain decimal number: optional sign, digits with an optional fraction, or a bare fraction.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_plain_decimal(c: str | Column, default: float | None = 0.0) -> Column:
    """Text trimmed of spaces and read as a plain decimal number, else ``default``.

    Blank, empty, ``NaN``, ``n/a``, ``1d``, thousands commas and null all give
    the default; Spark's own cast would accept ``NaN`` and ``1d``.
    """
    t = F.trim(col(c))
    return F.when(t.rlike(PLAIN_DECIMAL), t.cast("double")).otherwise(F.lit(default))


def coerce_numeric(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Every column (or ``columns``) read as a number: numbers keep their value,
    text is parsed as a plain decimal, and anything else (nulls included) is 0."""
    cols = list(columns) if columns is not None else df.columns
    out = {}
    for c in cols:
        dt = df.schema[c].dataType
        if isinstance(dt, (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
                           T.DecimalType)):
            out[c] = F.coalesce(F.nanvl(F.col(f"`{c}`").cast("double"), F.lit(0.0)), F.lit(0.0))
        else:
            out[c] = parse_plain_decimal(F.col(f"`{c}`").cast("string"))
    return df.withColumns(out)


def coded(c: str | Column, mapping: dict[str, int]) -> Column:
    """Exact-match lookup of a text value; anything else (null included) is null."""
    expr = None
    for k, v in mapping.items():
        expr = (F.when(col(c) == F.lit(k), F.lit(v)) if expr is None
                else expr.when(col(c) == F.lit(k), F.lit(v)))
    return expr


def churn_label(c: str | Column = spec.LABEL_TEXT) -> Column:
    """1 for exactly 'Yes', 0 for exactly 'No', otherwise null."""
    return coded(c, {"Yes": 1, "No": 0}).cast("int")


def yes_no_code(c: str | Column) -> Column:
    """1 for exactly 'Yes', 0 for exactly 'No', otherwise null."""
    return coded(c, {"Yes": 1, "No": 0}).cast("int")


def yes_flag(c: str | Column) -> Column:
    """1 only for exactly 'Yes'; 'No internet service', null and variants give 0."""
    return F.when(col(c) == F.lit("Yes"), F.lit(1)).otherwise(F.lit(0))


def contract_code(c: str | Column = "Contract") -> Column:
    """Month-to-month 0, One year 1, Two year 2, else null."""
    return coded(c, spec.CONTRACT_CODES).cast("int")


def indicator_name(column: str, value: str) -> str:
    """``Column_value`` with runs of spaces and brackets made one underscore."""
    cleaned = re.sub(r"[ ()\[\]]+", "_", value).rstrip("_")
    return f"{column}_{cleaned}"


def manifest_name_to_column(name: str) -> str:
    """Map a manifest feature name such as ``PaymentMethod_Credit card (automatic)``
    to its column name ``PaymentMethod_Credit_card_automatic``."""
    return re.sub(r"[ ()\[\]]+", "_", name).rstrip("_")


def one_hot(c: str, categories: Sequence[str], drop_first: bool = True,
            null_propagates: bool = True) -> list[Column]:
    """Indicator columns for sorted ``categories``, the first dropped.

    1.0 when the value equals the category exactly, 0.0 otherwise; a null
    source gives null indicators when ``null_propagates``, else 0.0.
    """
    cats = sorted(categories)
    if drop_first:
        cats = cats[1:]
    out = []
    for v in cats:
        eq = (col(c) == F.lit(v)).cast("double")
        if not null_propagates:
            eq = F.coalesce(eq, F.lit(0.0))
        out.append(eq.alias(indicator_name(c, v)))
    return out


def right_closed_bin(c: str | Column, edges: Sequence[float]) -> Column:
    """Bin i when value <= edges[i] (first match), open-ended; null stays null."""
    expr = None
    for i, e in enumerate(edges):
        expr = (F.when(col(c) <= F.lit(e), F.lit(i)) if expr is None
                else expr.when(col(c) <= F.lit(e), F.lit(i)))
    return F.when(col(c).isNull(), F.lit(None).cast("int")).otherwise(
        expr.otherwise(F.lit(len(edges)))).cast("int")


def spending_tier(c: str | Column) -> Column:
    return right_closed_bin(c, spec.SPENDING_TIER_EDGES)


def tenure_group(c: str | Column) -> Column:
    return right_closed_bin(c, spec.TENURE_GROUP_EDGES)


def risk_tier(p: str | Column) -> Column:
    """High at p >= 0.6, Medium at p >= 0.3, else Low; null stays null."""
    return (F.when(col(p) >= F.lit(spec.RISK_HIGH), F.lit("High"))
            .when(col(p) >= F.lit(spec.RISK_MEDIUM), F.lit("Medium"))
            .when(col(p).isNotNull(), F.lit("Low")))


def seeded_hash(c: str | Column, salt: str = spec.SPLIT_SALT) -> Column:
    """First 15 hex digits of md5('<salt>:' || value), as a non-negative bigint.

    Reproducible on any partitioning and in any engine with md5.
    """
    hexed = F.substring(F.md5(F.concat(F.lit(f"{salt}:"), col(c).cast("string"))), 1, 15)
    return F.conv(hexed, 16, 10).cast("bigint")


def unit_uniform(*cols: str | Column, salt: str = "u") -> Column:
    """A reproducible uniform draw in [0, 1) from the given columns."""
    h = F.xxhash64(F.lit(salt), *[col(c) for c in cols])
    return F.pmod(h, F.lit(1 << 52)).cast("double") / F.lit(float(1 << 52))


def safe_ratio(num: Column, den: Column, zero: float | None = 0.0) -> Column:
    """num / den, or ``zero`` when den is 0 or null (no ANSI divide error)."""
    r = F.try_divide(num.cast("double"), den.cast("double"))
    return r if zero is None else F.coalesce(r, F.lit(zero))


def format_count(c: str | Column) -> Column:
    """Integer with comma thousands separators, e.g. '12,345'."""
    return F.format_number(col(c), 0)


def format_percent(c: str | Column, digits: int = 2) -> Column:
    """Share as a percentage with ``digits`` decimals, e.g. '25.61%'."""
    return F.concat(F.format_number(col(c) * F.lit(100.0), digits), F.lit("%"))


def format_months(c: str | Column) -> Column:
    return F.concat(F.format_number(col(c), 1), F.lit(" mo"))


def format_dollars(c: str | Column) -> Column:
    return F.concat(F.lit("$"), F.format_number(col(c), 2))
