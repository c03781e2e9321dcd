"""Display formats for catalog tables, as native expressions.

Currency, plain rounding, significant digits, percentages, prefixes and
suffixes, and dates, the formats a catalog page offers for its columns.
Rounding is half up.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_currency(c: Column, symbol: str = "$", digits: int = 2, before: bool = True) -> Column:
    """Grouped thousands, fixed decimals and a currency symbol; negative amounts keep their sign first."""
    body = F.format_number(F.round(F.abs(c), digits), digits)
    sign = F.when(c < 0, F.lit("-")).otherwise(F.lit(""))
    return F.when(c.isNotNull(), F.concat(sign, F.lit(symbol), body) if before else F.concat(sign, body, F.lit(symbol)))


def format_round(c: Column, digits: int = 0, grouped: bool = True) -> Column:
    """Rounded to ``digits`` decimals (half up), optionally with grouped thousands."""
    if grouped:
        return F.format_number(F.round(c, digits), digits)
    return F.round(c, digits).cast(f"decimal(38,{digits})").cast("string")


def format_significant(c: Column, digits: int = 3) -> Column:
    """Rounded to ``digits`` significant digits (zero stays zero)."""
    mag = F.floor(F.log10(F.abs(c)))
    scale = (F.lit(digits - 1) - mag).cast("int")
    factor = F.pow(F.lit(10.0), scale)
    return F.when(c == 0, F.lit(0.0)).otherwise(F.round(c * factor) / factor)


def format_percent(c: Column, digits: int = 0) -> Column:
    """A fraction as a percentage text, ``0.125`` -> ``12.5%`` with ``digits=1``."""
    return F.when(c.isNotNull(), F.concat(F.format_number(F.round(c * 100, digits), digits), F.lit("%")))


def with_affix(c: Column, prefix: str = "", suffix: str = "") -> Column:
    return F.when(c.isNotNull(), F.concat(F.lit(prefix), c.cast("string"), F.lit(suffix)))


def format_date(c: Column, pattern: str = "yyyy-MM-dd") -> Column:
    return F.date_format(c, pattern)
