"""Lookups in tables sorted by key, and the report built on them."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows
from weft.jobs.weather import stale_weather_days
from weft.plans.weather_sql import STALE_DAYS_SQL
from weft.sinks.sorted_tables import rows_for_keys, write_sorted


@pytest.fixture(scope="module")
def sorted_table(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("sorted") / "table")
    rows = spark.range(2000).selectExpr("if(id = 7, null, lpad(id * 2, 5, '0')) as k", "id as v")
    write_sorted(rows.union(rows.where("id = 900")), path, "k", parts=16)
    return path


def _found(spark, path, keys):
    return rows_for_keys(spark, path, spark.createDataFrame([(k,) for k in keys], "k string"), "k")


def test_few_and_many_keys_find_the_same_rows(spark, sorted_table):
    few = _found(spark, sorted_table, ["00000", "01800", "01800", "01801", "00014", None, "", "zz"])
    assert few.columns == ["k", "v"]
    assert sorted(r.v for r in few.collect()) == [0, 900, 900]
    keys = [f"{i:05d}" for i in range(0, 5000, 3)]
    many = sorted(r.v for r in _found(spark, sorted_table, keys).collect())
    assert many == sorted([i for i in range(2000) if i * 2 % 3 == 0 and i != 7] + [900])
    assert _found(spark, sorted_table, []).count() == 0


def test_only_parts_that_can_hold_the_keys_are_opened(spark, tmp_path):
    path = tmp_path / "table"
    write_sorted(spark.range(2000).selectExpr("lpad(id, 5, '0') as k", "id as v"), str(path), "k", parts=16)
    keys = [f"{i:05d}" for i in range(1000, 1040)]
    holding = {r.part for r in spark.read.parquet(str(path / "rows")).where(f"k between '{keys[0]}' and '{keys[-1]}'").select("part").distinct().collect()}
    assert len(holding) <= 2
    others = [f for f in path.glob("rows/part=*/*.parquet") if int(f.parent.name[5:]) not in holding]
    assert len(others) >= 13
    for file in others:  # spoilt for the test: opening one of them would fail
        file.write_bytes(b"no table")
    assert sorted(r.v for r in _found(spark, str(path), keys).collect()) == list(range(1000, 1040))
    assert [r.v for r in _found(spark, str(path), keys[:3]).collect()] == [1000, 1001, 1002]


def test_an_empty_table_has_no_rows_for_any_key(spark, tmp_path):
    path = str(tmp_path / "empty")
    write_sorted(spark.createDataFrame([], "k string, v int"), path, "k")
    assert _found(spark, path, ["a"]).count() == 0


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_stale_days(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert assert_same_rows(stale_weather_days(spark, data_dir), STALE_DAYS_SQL, data_dir)
