"""Loads of the warehouse and of its test databases, from the refresh log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.predicates import not_in_set
from ..operators.temporal import latest_before
from .catalog import HISTORY_PROJECT, PRODUCTION_LOAD_DB

TEST_DATABASES = ["EDWDEV", "EDWQA"]


def production_loads(refresh_log: DataFrame) -> DataFrame:
    """Dated loads of the production warehouse, without those of history tables."""
    return refresh_log.where((F.col("db_nm") == PRODUCTION_LOAD_DB) & not_in_set(F.col("project_nm"), [HISTORY_PROJECT]) & F.col("ts_refresh").isNotNull())


def test_load_baseline(refresh_log: DataFrame) -> DataFrame:
    """For each load of a test database, the last production load of the same table before it, and the seconds between.

    A row that the log repeats counts once.
    """
    tests = refresh_log.where(F.col("db_nm").isin(TEST_DATABASES)).select("log_id", "db_nm", "schema_nm", "table_nm", "ts_refresh")
    found = latest_before(tests, production_loads(refresh_log), ["schema_nm", "table_nm"], "ts_refresh", "prod_refresh")
    # few rows repeat: they are looked for after the shuffle only
    found = found.repartition("log_id").dropDuplicates(["log_id"])
    return found.withColumn("lag_seconds", F.floor((F.unix_micros("ts_refresh") - F.unix_micros("prod_refresh")) / 1_000_000))
