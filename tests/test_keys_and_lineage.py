"""Search for keys, sources by shared columns and near names, against plain versions on hand-made and random rows."""

import json
import random
import subprocess
import sys
from itertools import combinations
from pathlib import Path

import pytest
from cadastra.plans.lineage import best_sources, name_exception_candidates, near_names, table_source_match

COLUMNS = "source_system string, table_catalog string, table_schema string, table_name string, column_name string, ordinal_position int"


def plain_keys(columns, rows):
    rows = set(rows)
    found = []
    for n in range(1, len(columns) + 1):
        for some in combinations(range(len(columns)), n):
            if not any(set(k) <= set(some) for k in found) and len({tuple(r[i] for i in some) for r in rows}) == len(rows):
                found.append(some)
    return sorted(", ".join(columns[i] for i in k) for k in found)


SEARCH = """
import sys
from pyspark.sql import SparkSession
from cadastra.plans.keys import smallest_keys
spark = SparkSession.builder.master("local[4]").config(map={
    "spark.ui.enabled": "false", "spark.sql.shuffle.partitions": "4", "spark.eventLog.enabled": "true", "spark.eventLog.dir": "file://" + sys.argv[1],
    "spark.eventLog.compress": "false", "spark.eventLog.rolling.enabled": "false"}).getOrCreate()
t = spark.range(200_000).selectExpr("id", "sha1(string(id)) name", "id % 500 a", "id div 500 b")
assert sorted(r.key_columns for r in smallest_keys(spark, {"t": t}, 1_000).collect()) == ["a, b", "id", "name"]
spark.stop()
"""


def test_best_sources_of_random_sets(spark):
    rng = random.Random(2)
    pick = lambda: sorted({f"c{min(int(rng.expovariate(0.15)), 40)}" for _ in range(rng.randint(1, 12))})
    sources = {tuple(pick()) for _ in range(60)}
    wanted = {tuple(pick()) for _ in range(80)} | {("none",)}
    table = spark.createDataFrame([(list(s), i) for i, s in enumerate(sorted(sources))], "cols array<string>, place int")
    got = {tuple(r.cols): (r.shared, r.source.place) for r in best_sources(spark.createDataFrame([(list(w),) for w in wanted], "cols array<string>"), table).collect()}
    want = {}
    for w in wanted:
        shared, _, place = min((-len(set(s) & set(w)), len(s), i) for i, s in enumerate(sorted(sources)))
        if shared:
            want[w] = (-shared, place)
    assert got == want


def test_sources_lend_their_keys(spark):
    tables = {("PROD", "REAL_PROP", "LAND"): "PID LINE SIZE", ("PROD", "REAL_PROP", "LAND_2019"): "PID LINE SIZE", ("PROD", "X", "WIDE"): "PID LINE SIZE PRICE DATE_KEY",
              ("EDW", "E", "VW_LAND"): "PID LINE SIZE", ("EDW", "E", "VW_LAND_HIST"): "PID LINE SIZE DATE_KEY", ("EDW", "E", "VW_MORE"): "PID LINE SIZE DATE_KEY OTHER MORE",
              ("EDW", "E", "VW_PART"): "PID SIZE", ("ARCH", "A", "ALONE"): "NOTHING ELSE"}
    columns = spark.createDataFrame([(s, "c", schema, t, c, i) for (s, schema, t), cs in tables.items() for i, c in enumerate(cs.split())], COLUMNS)
    keys = spark.createDataFrame([("c", "REAL_PROP", "LAND", "LINE", 2), ("c", "REAL_PROP", "LAND", "PID", 1), ("c", "REAL_PROP", "LAND", "NOTE_MNC", 3), ("c", "X", "WIDE", "PID", 1)],
                                 "table_catalog string, table_schema string, table_name string, column_name string, ordinal_position int")
    got = {r.table_name: (r.from_table, r.shared, r.share, r.primary_keys) for r in table_source_match(columns, keys).collect()}
    assert got == {"VW_LAND": ("LAND", 3, 1.0, "PID, LINE"), "VW_LAND_HIST": ("WIDE", 4, 1.0, "PID"), "VW_MORE": ("WIDE", 4, 4 / 6, "PID"),
                   "VW_PART": ("LAND", 2, 1.0, None), "ALONE": (None, 0, 0.0, None)}
    got = {r.table_name: r.primary_keys for r in table_source_match(columns.where("table_name <> 'WIDE'"), keys).collect()}
    assert got == {"VW_LAND": "PID, LINE", "VW_LAND_HIST": "PID, LINE, DATE_KEY", "VW_MORE": None, "VW_PART": None, "ALONE": None}


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("edits", [1, 3])
def test_all_near_names_are_found(spark, edits):
    rng = random.Random(9)
    make = lambda: "".join(rng.choices("ABÉ_", k=rng.randint(0, 11)))
    left, right = ({make() for _ in range(250)} for _ in range(2))
    got = near_names(*(spark.createDataFrame([(x,) for x in names], f"{side}_name string") for side, names in (("left", left), ("right", right))), edits).collect()
    want = {(a, b, d) for a in left for b in right if (d := edit_distance(a, b)) <= edits}
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_known_name_exceptions_come_first(spark):
    names = [("EDW", "VW_CAMA_PARCEL_EXTENSIONS"), ("EDW", "VW_CAMA_INC_LF_INC_ACTUAL"), ("EDW", "VW_CAMA_INC_LF_INC_ACTUAL_HIST"), ("EDW", "VW_CAMA_LAND"),
             ("EDW", "VW_PTS_LANE"), ("PROD", "PARCEL_EXTENSION"), ("PROD", "INCOME_LF_INC_ACTUAL"), ("PROD", "LAND"), ("PROD", "LAND2")]
    columns = spark.createDataFrame([(s, "c", "REAL_PROP", t, c, i) for s, t in names for i, c in enumerate("ab")], COLUMNS)
    assert [tuple(r) for r in name_exception_candidates(columns).collect()] == [
        ("PARCEL_EXTENSIONS", "PARCEL_EXTENSION", 1, 1 - 1 / 17, 1), ("INC_LF_INC_ACTUAL", "INCOME_LF_INC_ACTUAL", 3, 1 - 3 / 20, 2)]
