"""Column filters and search over a browsable table, as DataFrame filters.

These are the filters a catalog page offers on each column (text search,
numeric and time ranges, value sets, true/false/missing) plus a search box
over all columns, and the bounds each filter shows. Every filter is a plain
predicate, so Spark pushes the simple ones into the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import highlight, regex_match, smart_match


def column_search(df: DataFrame, column: str, query: str | None, regex: bool = False,
                  ignore_case: bool = True) -> DataFrame:
    """Rows whose ``column`` smart-matches ``query`` (every word) or matches it as a regex."""
    c = F.col(column)
    cond = regex_match(c, query or "", ignore_case) if regex else smart_match(c, query)
    return df.filter(cond)


def row_text(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """All columns as text joined by single spaces, missing values left out."""
    cols = columns or df.columns
    return F.concat_ws(" ", *[F.col(c).cast("string") for c in cols])


def global_search(df: DataFrame, query: str | None, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows whose joined column text contains every search word (case-insensitive)."""
    return df.filter(smart_match(row_text(df, columns), query))


def range_condition(c: Column, low=None, high=None, dtype: T.DataType | None = None) -> Column:
    """Inclusive range; missing values (and NaN for floating types) never pass."""
    cond = c.isNotNull()
    if low is not None:
        cond = cond & (c >= F.lit(low))
    if high is not None:
        cond = cond & (c <= F.lit(high))
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        cond = cond & ~F.isnan(c)
    return cond


def range_filter(df: DataFrame, column: str, low=None, high=None) -> DataFrame:
    return df.filter(range_condition(F.col(column), low, high, df.schema[column].dataType))


def in_set_condition(c: Column, values: Iterable) -> Column:
    vals = list(values)
    if not vals:
        return F.lit(True)
    return F.coalesce(c.isin(vals), F.lit(False))


def in_set_filter(df: DataFrame, column: str, values: Iterable) -> DataFrame:
    """Rows whose value is one of ``values``; an empty choice keeps every row."""
    return df.filter(in_set_condition(F.col(column), values))


def logical_condition(c: Column, selected: Iterable[str]) -> Column:
    """True/false filter where a missing value is the choice ``'na'``."""
    sel = [s.lower() for s in selected]
    if not sel:
        return F.lit(True)
    flag = F.coalesce(F.lower(c.cast("string")), F.lit("na"))
    return flag.isin(sel)


def logical_filter(df: DataFrame, column: str, selected: Iterable[str]) -> DataFrame:
    return df.filter(logical_condition(F.col(column), selected))


def all_of(conditions: Sequence[Column]) -> Column:
    return reduce(lambda a, b: a & b, conditions, F.lit(True))


def filter_bounds(df: DataFrame, range_columns: Sequence[str], value_columns: Sequence[str],
                  ts_format: str = "yyyy-MM-dd HH:mm:ss.SSSSSS") -> DataFrame:
    """Per column: min/max as text for range columns, distinct-value count for the others, NULL count.

    One aggregation over the table (partial per task), then one row per column.
    """
    aggs = []
    for c in range_columns:
        aggs += [F.min(c).alias(f"mn_{c}"), F.max(c).alias(f"mx_{c}")]
    for c in value_columns:
        aggs.append(F.count_distinct(c).alias(f"nd_{c}"))
    for c in [*range_columns, *value_columns]:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"nn_{c}"))
    one = df.agg(*aggs)
    types = {f.name: f.dataType for f in df.schema.fields}
    for c in range_columns:
        types[f"mn_{c}"] = types[c]
        types[f"mx_{c}"] = types[c]

    def as_text(c: str) -> Column:
        if isinstance(types[c], (T.TimestampType, T.TimestampNTZType)):
            return F.date_format(F.col(c), ts_format)
        return F.col(c).cast("string")

    rows = [F.struct(F.lit(c).alias("column"), as_text(f"mn_{c}").alias("min_value"),
                     as_text(f"mx_{c}").alias("max_value"), F.lit(None).cast("bigint").alias("values"),
                     F.col(f"nn_{c}").alias("nulls")) for c in range_columns]
    rows += [F.struct(F.lit(c).alias("column"), F.lit(None).cast("string").alias("min_value"),
                      F.lit(None).cast("string").alias("max_value"), F.col(f"nd_{c}").alias("values"),
                      F.col(f"nn_{c}").alias("nulls")) for c in value_columns]
    return one.select(F.inline(F.array(*rows)))


def approx_filter_bounds(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per column: approximate distinct non-null values (HyperLogLog++), exact rows and NULLs.

    Sketches merge across tasks, so the cost is one scan and a few KB per column per task.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in df.columns:
        aggs += [F.approx_count_distinct(c, rsd).alias(f"d_{c}"), F.count_if(F.col(c).isNull()).alias(f"n_{c}")]
    one = df.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column"), F.col(f"d_{c}").alias("distinct"), F.col("_rows").alias("rows"),
                     F.col(f"n_{c}").alias("nulls")) for c in df.columns]
    return one.select(F.inline(F.array(*rows)))


def search_highlight(df: DataFrame, column: str, query: str | None, out: str = "highlighted") -> DataFrame:
    """Matching rows with each searched word wrapped in ``<mark>`` tags."""
    return column_search(df, column, query).withColumn(out, highlight(F.col(column), query))


def shrink_range(bounds: DataFrame, selection: dict[str, tuple]) -> DataFrame:
    """Range selections clipped to new filter bounds, one row per column of ``bounds``.

    ``bounds`` has ``column``, ``min_value`` and ``max_value`` as text, as from
    :func:`filter_bounds`; ``selection`` maps a column to the user's (low, high).
    A selection inside the new bounds is kept; the part outside is cut to the
    bounds; a column without a selection takes the bounds themselves. Numbers
    are in ``low`` and ``high``, times in ``low_time`` and ``high_time``.
    """
    def clip(kind: str, chosen: dict[str, tuple]) -> list[Column]:
        mn, mx = F.col("min_value").try_cast(kind), F.col("max_value").try_cast(kind)
        pick = lambda end: F.coalesce(*(F.when(F.col("column") == c, F.lit(r[end]).cast(kind)) for c, r in chosen.items()), F.lit(None).cast(kind))
        return [mn, mx, F.least(F.greatest(F.coalesce(pick(0), mn), mn), mx), F.greatest(F.least(F.coalesce(pick(1), mx), mx), mn)]

    times = {c: r for c, r in selection.items() if isinstance(r[0], date)}
    mn, mx, low, high = clip("double", {c: r for c, r in selection.items() if c not in times})
    _, _, first, last = clip("timestamp", times)
    return bounds.select("column", mn.alias("min_value"), mx.alias("max_value"), low.alias("low"), high.alias("high"),
                         F.when(mn.isNull(), first).alias("low_time"), F.when(mn.isNull(), last).alias("high_time"))

