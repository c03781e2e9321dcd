"""Relational building blocks with the NULL and ordering rules the catalog jobs need.

Every operator takes and returns DataFrames and is lazy; nothing is collected.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(cs: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cs]


def first_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``keys``: the first by ``order`` (add a tie-breaker for a fixed choice).

    ``row_number() = 1`` over a window is planned by Spark as a window-group
    limit, so each task keeps only the current best row per group before the
    sort finishes.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_rn", F.row_number().over(w))
              .filter(F.col("_rn") == 1).drop("_rn"))


def latest_per_group(df: DataFrame, keys: Sequence[str], ts: str, tie: Sequence[str] = (),
                     nulls_latest: bool = False) -> DataFrame:
    """Row with the greatest ``ts`` per group.

    ``nulls_latest`` makes a missing time count as the latest (a database that
    sorts NULLs first in descending order); otherwise NULL loses.
    """
    t = F.col(ts)
    o = t.desc_nulls_first() if nulls_latest else t.desc_nulls_last()
    return first_per_group(df, keys, [o, *[F.col(c).desc_nulls_last() for c in tie]])


def ordered_list(value: str, order: str, sep: str = ", ") -> Column:
    """Aggregate: values joined by ``sep`` in ascending ``order`` (ties by value).

    NULL values are skipped; an empty group gives NULL.
    """
    pairs = F.collect_list(F.when(F.col(value).isNotNull(), F.struct(F.col(order).alias("o"), F.col(value).alias("v"))))
    joined = F.array_join(F.transform(F.array_sort(pairs), lambda s: s["v"]), sep)
    return F.when(F.size(pairs) > 0, joined)


def first_by_order(value: str, order: str) -> Column:
    """Aggregate: ``value`` of the row with the lowest ``order`` (ties by value)."""
    return F.min_by(F.col(value), F.struct(F.col(order), F.col(value)))


def null_safe_join(left: DataFrame, right: DataFrame, on: Sequence[tuple[str, str]] | Sequence[str],
                   how: str = "left") -> DataFrame:
    """Equi-join where missing keys match each other; right key columns are dropped.

    ``on`` is a list of names shared by both sides or of ``(left, right)`` pairs.
    """
    pairs = [(k, k) if isinstance(k, str) else k for k in on]
    r = right
    renamed = {}
    for _, rk in pairs:
        if rk in left.columns:
            renamed[rk] = f"_r_{rk}"
    if renamed:
        r = r.withColumnsRenamed(renamed)
    cond = reduce(lambda a, b: a & b, [left[lk].eqNullSafe(r[renamed.get(rk, rk)]) for lk, rk in pairs])
    out = left.join(r, cond, how)
    return out.drop(*[r[renamed.get(rk, rk)] for _, rk in pairs])


def natural_full_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Full outer join on every shared column, NULL matching NULL; shared columns coalesced."""
    shared = [c for c in left.columns if c in right.columns]
    if not shared:
        raise ValueError("no shared columns for a natural join")
    l = left.alias("_l")
    r = right.alias("_r")
    cond = reduce(lambda a, b: a & b, [F.col(f"_l.{c}").eqNullSafe(F.col(f"_r.{c}")) for c in shared])
    j = l.join(r, cond, "full")
    cols = [F.coalesce(F.col(f"_l.{c}"), F.col(f"_r.{c}")).alias(c) for c in shared]
    cols += [F.col(f"_l.{c}") for c in left.columns if c not in shared]
    cols += [F.col(f"_r.{c}") for c in right.columns if c not in shared]
    return j.select(*cols)


class KeyedUpdateError(ValueError):
    """An update names a key missing from the target or names one key twice."""


def keyed_update(target: DataFrame, updates: DataFrame, key: str, check: bool = True) -> DataFrame:
    """Overwrite ``target`` columns with ``updates`` values on matching ``key``.

    Every non-key column of ``updates`` replaces the target's, a NULL included
    (this is a replacement, not a patch). With ``check`` the update must name
    each key at most once and only keys present in the target; both checks
    run as one aggregate job (one result row) and raise :class:`KeyedUpdateError`.
    """
    upd_cols = [c for c in updates.columns if c != key]
    missing = [c for c in upd_cols if c not in target.columns]
    if missing:
        raise KeyedUpdateError(f"update columns not in target: {missing}")
    if check:
        per_key = updates.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
        present = target.select(key).distinct().withColumn("_present", F.lit(True))
        verdict = (per_key.join(present, key, "left")
                   .agg(F.max("_n").alias("most"), F.count_if(F.col("_present").isNull()).alias("missing"))
                   .first())
        if verdict is not None and (verdict["most"] or 0) > 1:
            raise KeyedUpdateError(f"update names a {key} more than once")
        if verdict is not None and verdict["missing"]:
            raise KeyedUpdateError(f"update names a {key} missing from the target")
    u = updates.select(F.col(key).alias("_ukey"), F.lit(True).alias("_hit"),
                       *[F.col(c).alias(f"_u_{c}") for c in upd_cols])
    j = target.join(u, target[key] == u["_ukey"], "left")
    out = [F.when(F.col("_hit"), F.col(f"_u_{c}")).otherwise(target[c]).alias(c) if c in upd_cols else target[c]
           for c in target.columns]
    return j.select(*out)


def union_all_by_name(frames: Sequence[DataFrame], allow_missing: bool = True) -> DataFrame:
    """UNION ALL matching columns by name; missing columns become NULL."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=allow_missing), frames)


def duplicate_keys(df: DataFrame, keys: Sequence[str], count_col: str = "n") -> DataFrame:
    """Key values held by two or more rows, with their row count (missing keys group together).

    Partial aggregation runs before the shuffle, so a hot key costs one row per task.
    """
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col)).filter(F.col(count_col) > 1)


def typed_null(dtype: str) -> Column:
    return F.lit(None).cast(dtype)


def latest_by_order(df: DataFrame, keys: Sequence[str], order: Sequence[Column], values: Sequence[str]) -> DataFrame:
    """One row per ``keys`` carrying ``values`` of the row with the greatest ``order`` tuple.

    Implemented as ``max_by`` over structs, a hash aggregate with a partial
    step before the shuffle: a hot key never gathers its rows in one task.
    Put a unique column last in ``order`` for a fixed choice among ties.
    """
    o = F.struct(*[c.alias(f"_o{i}") for i, c in enumerate(order)])
    v = F.struct(*[F.col(c) for c in values])
    g = df.groupBy(*keys).agg(F.max_by(v, o).alias("_best"))
    return g.select(*keys, *[F.col("_best")[c].alias(c) for c in values])


def with_row_number(df: DataFrame, order: Sequence[Column], name: str = "row_num") -> DataFrame:
    """1-based row number over a global order, without moving all rows into one task.

    The data is range-sorted across partitions and checkpointed (so both
    passes below see identical partitions), then each row's number is its
    partition's offset plus its position inside the partition. Only one small
    row per partition (its count) is gathered and broadcast. Rows equal in
    ``order`` take consecutive numbers in an unspecified order.
    """
    from ..session import checkpoint_dir

    checkpoint_dir(df.sparkSession)
    ordered = df.orderBy(*order).checkpoint(eager=True)
    ids = ordered.withColumn("_mid", F.monotonically_increasing_id())
    ids = ids.withColumn("_part", F.shiftright(F.col("_mid"), 33)).withColumn(
        "_pos", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1)))
    counts = ids.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_off"))
    out = ids.join(F.broadcast(offsets), "_part")
    return out.select((F.col("_off") + F.col("_pos") + 1).alias(name), *df.columns)
