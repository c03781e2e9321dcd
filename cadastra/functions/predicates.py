"""Predicates with explicit NULL behaviour.

Spark's three-valued logic drops rows whose predicate is NULL. The catalog
rules are written the other way in places: "not in the set" and "does not
match" keep a missing value. These helpers make each choice visible.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def in_set(c: Column, values: Iterable) -> Column:
    """Membership that is FALSE (never NULL) for a missing value."""
    return F.coalesce(c.isin(list(values)), F.lit(False))


def not_in_set(c: Column, values: Iterable) -> Column:
    """Negated membership that keeps missing values (unlike SQL ``NOT IN``)."""
    return ~in_set(c, values)


def matches(c: Column, pattern: str) -> Column:
    """Regex search that is FALSE for a missing value."""
    return F.coalesce(c.rlike(pattern), F.lit(False))


def not_matches(c: Column, pattern: str) -> Column:
    """Negated regex search that keeps missing values."""
    return ~matches(c, pattern)


def ends_with_year(c: Column) -> Column:
    """Name ends in ``_20`` plus two digits (a yearly copy). NULL for a missing name."""
    return c.rlike("_20[0-9]{2}$")


def null_safe_eq(left: Column, right: Column) -> Column:
    """Equality where two missing values match."""
    return left.eqNullSafe(right)
