"""The warehouse's data tests: keys not NULL, keys unique, facts pointing at dimensions.

``check_suite`` runs all sixteen tests and reports a row per test; it never
stops at the first failure.  ``require_passed`` turns a failing suite into an
exception so that downstream consumers do not read a broken build, while the
built tables stay in place.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.operators.checks import null_rows, orphan_rows, repeated_values
from paddock.plans import star

# The declared not-NULL checks of the raw tables: (table, column).
NOT_NULL_CHECKS = [
    ("drivers", "driver_id"), ("constructors", "constructor_id"),
    ("races", "race_id"), ("races", "season"),
    ("race_results", "race_id"), ("race_results", "driver_id"),
    ("race_results", "constructor_id"),
]
UNIQUE_CHECKS = [("drivers", "driver_id"), ("constructors", "constructor_id"), ("races", "race_id")]
RELATIONSHIPS = [("driver_id", "drivers", "driver_id"),
                 ("constructor_id", "constructors", "constructor_id"),
                 ("race_id", "races", "race_id")]


class DataQualityError(RuntimeError):
    """Raised when a build's data tests fail."""


def _tables(drivers, constructors, races, results) -> dict[str, DataFrame]:
    return {"drivers": drivers, "constructors": constructors, "races": races,
            "race_results": results}


def check_not_null(drivers, constructors, races, results) -> DataFrame:
    t = _tables(drivers, constructors, races, results)
    parts = [null_rows(t[name], column, name, t[name].columns[0])
             for name, column in NOT_NULL_CHECKS]
    return reduce(DataFrame.unionByName, parts)


def check_unique(drivers, constructors, races) -> DataFrame:
    t = {"drivers": drivers, "constructors": constructors, "races": races}
    return reduce(DataFrame.unionByName,
                  [repeated_values(t[name], column, name) for name, column in UNIQUE_CHECKS])


def check_relationships(results, drivers, constructors, races) -> DataFrame:
    parents = {"drivers": drivers, "constructors": constructors, "races": races}
    parts = [orphan_rows(results.select("race_id", "driver_id", "constructor_id"), column,
                         parents[parent], field)
             .select(F.lit(column).alias("column_name"), "race_id", "driver_id",
                     F.col(column).alias("value"))
             for column, parent, field in RELATIONSHIPS]
    return reduce(DataFrame.unionByName, parts)


def check_suite(drivers, constructors, races, results,
                built: dict[str, DataFrame] | None = None) -> DataFrame:
    """Sixteen test rows: model, column_name, test, failures, passed.

    ``built`` holds the stored dimensions and base fact (``dim_drivers``,
    ``dim_constructors``, ``dim_races``, ``fact_results``); given them, the tests
    of those models read what was built instead of deriving it again.

    NULL counts come from one aggregate per table (one scan each); unique
    tests count distinct repeated values; relationship tests count orphan
    rows with anti-joins.  The four staging models and the base fact are
    projections of the raw tables, so their tests read the raw tables.
    """
    def null_counts(df: DataFrame, columns: list[str]) -> dict[str, F.Column]:
        return {c: F.count_if(F.col(c).isNull()).cast("bigint") for c in columns}

    stg = {"drivers": star.stg_drivers(drivers), "constructors": star.stg_constructors(constructors),
           "races": star.stg_races(races), "race_results": star.stg_results(results)}
    model_of = {"drivers": "stg_drivers", "constructors": "stg_constructors",
                "races": "stg_races", "race_results": "stg_results"}

    rows: list[DataFrame] = []
    by_table: dict[str, list[str]] = {}
    dims = {"drivers": star.dim_drivers(drivers), "constructors": star.dim_constructors(constructors),
            "races": star.dim_races(races)}
    fact = star.fact_results(results)
    if built:
        dims = {name: built[f"dim_{name}"] for name in dims}
        fact = built["fact_results"]
    for table, column in NOT_NULL_CHECKS:
        by_table.setdefault(table, []).append(column)
    for table, columns in by_table.items():
        models = {model_of[table]: stg[table]}
        if table == "race_results":
            models["fact_results"] = fact
        for model, df in models.items():
            counts = df.agg(*[v.alias(k) for k, v in null_counts(df, columns).items()])
            for c in columns:
                rows.append(counts.select(F.lit(model).alias("model"), F.lit(c).alias("column_name"),
                                          F.lit("not_null").alias("test"),
                                          F.col(c).alias("failures")))
    for table, column in UNIQUE_CHECKS:
        failures = repeated_values(stg[table], column, table).agg(
            F.count("*").cast("bigint").alias("failures"))
        rows.append(failures.select(F.lit(model_of[table]).alias("model"),
                                    F.lit(column).alias("column_name"),
                                    F.lit("unique").alias("test"), "failures"))
    for column, parent, field in RELATIONSHIPS:
        failures = orphan_rows(fact.select(column), column, dims[parent], field).agg(
            F.count("*").cast("bigint").alias("failures"))
        rows.append(failures.select(F.lit("fact_results").alias("model"),
                                    F.lit(column).alias("column_name"),
                                    F.lit("relationships").alias("test"), "failures"))
    suite = reduce(DataFrame.unionByName, rows)
    return suite.withColumn("passed", F.col("failures") == 0)


def require_passed(suite_rows: list) -> None:
    """Raise ``DataQualityError`` naming the failed tests of collected suite rows."""
    failed = [f"{r['model']}.{r['column_name']} {r['test']} ({r['failures']})"
              for r in suite_rows if not r["passed"]]
    if failed:
        raise DataQualityError("data tests failed: " + ", ".join(failed))
