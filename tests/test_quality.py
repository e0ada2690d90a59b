"""Every data test fails on a planted defect, and a failing suite stops consumers."""

import datetime

import pytest

from paddock import schemas
from paddock.plans import quality


def _tables(spark):
    # Made-up rows with planted defects: a NULL driver key, a repeated constructor key,
    # a race with no season, and results pointing at missing dimension rows.
    drivers = spark.createDataFrame(
        [("a", "AAA", "Ann", "Able", "X", datetime.date(1990, 1, 1)),
         (None, None, "No", "Key", "X", None)], schemas.DRIVERS)
    constructors = spark.createDataFrame(
        [("x", "Team X", "X", None), ("x", "Team X again", "X", None)], schemas.CONSTRUCTORS)
    races = spark.createDataFrame(
        [("s_2000_1", "s", 2000, 1, "R1", None, None, "c1", "C1", None, None),
         ("s_2000_2", "s", None, 2, "R2", None, None, "c1", "C1", None, None)], schemas.RACES)
    results = spark.createDataFrame(
        [("s_2000_1", "s", 2000, 1, "a", "x", 1, 9.0, "Finished"),
         ("s_2000_1", "s", 2000, 1, "ghost", "x", 2, 6.0, "Finished"),
         ("s_2000_9", "s", 2000, 9, "a", "nobody", 1, 9.0, None),
         ("s_2000_1", "s", 2000, 1, "A", None, 3, 4.0, "Engine")], schemas.RACE_RESULTS)
    return drivers, constructors, races, results


def test_each_check_counts_its_defects(spark):
    drivers, constructors, races, results = _tables(spark)
    suite = {(r.model, r.column_name, r.test): (r.failures, r.passed)
             for r in quality.check_suite(drivers, constructors, races, results).collect()}
    assert len(suite) == 16
    assert suite[("stg_drivers", "driver_id", "not_null")] == (1, False)
    assert suite[("stg_constructors", "constructor_id", "unique")] == (1, False)
    assert suite[("stg_races", "season", "not_null")] == (1, False)
    assert suite[("stg_results", "constructor_id", "not_null")] == (1, False)
    assert suite[("fact_results", "constructor_id", "not_null")] == (1, False)
    # 'ghost' and 'A' (case differs from 'a') have no driver row.
    assert suite[("fact_results", "driver_id", "relationships")] == (2, False)
    assert suite[("fact_results", "constructor_id", "relationships")] == (1, False)
    assert suite[("fact_results", "race_id", "relationships")] == (1, False)
    assert suite[("stg_races", "race_id", "unique")] == (0, True)
    rel = {(r.column_name, r.value)
           for r in quality.check_relationships(results, drivers, constructors, races).collect()}
    assert rel == {("driver_id", "ghost"), ("driver_id", "A"), ("constructor_id", "nobody"),
                   ("race_id", "s_2000_9")}


def test_failing_suite_raises(spark):
    rows = quality.check_suite(*_tables(spark)).collect()
    with pytest.raises(quality.DataQualityError):
        quality.require_passed(rows)
