"""Row counts of many tables in one Spark job."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def table_row_census(read: Callable[[str], DataFrame], names: Sequence[str], batch: int = 200) -> DataFrame:
    """One row per table: ``table_name`` and ``records`` (all rows, repeats included).

    Each table contributes a global ``count(*)`` (no columns read), and the
    counts are unioned so that they run as parallel stages of one job. Very
    long lists are unioned in batches of ``batch`` tables to keep plans small.
    """
    parts = [read(n).agg(F.count(F.lit(1)).alias("records")).select(F.lit(n).alias("table_name"), "records")
             for n in names]
    if not parts:
        raise ValueError("no tables to count")
    chunks = [reduce(DataFrame.unionAll, parts[i:i + batch]) for i in range(0, len(parts), batch)]
    return reduce(DataFrame.unionAll, chunks)
