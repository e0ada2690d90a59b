"""Whole-warehouse jobs: ingesting all endpoints and refreshing the models."""

from __future__ import annotations

import hashlib
import os
import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock import schemas
from paddock.plans import ingest
from paddock.session import checkpoint
from paddock.sources.releases import Part, Releases
from paddock.streaming.sinks import is_stored, read_or_empty


def _join(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}" if "://" in base else os.path.join(base, name)


def ingest_all(spark: SparkSession, pages: DataFrame, stored: dict[str, DataFrame],
               target_root: str) -> DataFrame:
    """Run the four loads in order and append each table's new rows under ``target_root``.

    Returns one row per table: processed records, inserted rows, failed or
    invalid fetches, and the table's row count after the load.  A failed
    fetch does not fail the job; a failed write does.
    """
    summaries = []
    for endpoint, table in ingest.ENDPOINT_TABLE.items():
        result = ingest.load(pages, stored[table], endpoint)
        inserted = ingest.commit(result.new_rows, _join(target_root, table), table)
        counts = result.outcomes.agg(
            F.sum("processed").cast("bigint").alias("processed"),
            F.count_if(F.col("outcome") != "loaded").cast("bigint").alias("failed_fetches")).first()
        rows_after = stored[table].count() + inserted
        summaries.append((table, counts["processed"] or 0, inserted, counts["failed_fetches"] or 0,
                          rows_after))
    return spark.createDataFrame(
        summaries, "table_name string, processed bigint, inserted bigint, failed_fetches bigint, "
                   "rows_after bigint")


# Model refresh -----------------------------------------------------------------

DIMENSIONS = ["dim_drivers", "dim_constructors", "dim_races", "fact_results"]
DEFAULT_MARTS = [
    "fact_results_enriched", "fact_championships", "fact_championships_enriched",
    "fact_championship_progression", "fact_championship_margin", "fact_champion_win_share",
    "fact_driver_career_archetypes", "fact_podium_diversity_index", "fact_fumble_index",
    "fact_driver_dynasty_enhanced", "fact_constructor_dynasty_enhanced",
    "fact_dynasty_stability_index",
]
EXPERIMENTS = ["fact_driver_titles", "fact_driver_titles_by_decade", "fact_driver_titles_ranked",
               "fact_driver_dynasties_5yr", "fact_driver_dynasty_summary"]
# Fact-sized tables are stored partitioned by season.
PARTITIONED = {"race_results": ["season"], "fact_results": ["season"], "fact_results_enriched": ["season"],
               "fact_championship_progression": ["season"]}
# The loaded tables and models that each model reads.
MODEL_INPUTS = {
    "dim_drivers": ["drivers"], "dim_constructors": ["constructors"], "dim_races": ["races"],
    "fact_results": ["race_results"],
    "fact_results_enriched": ["race_results", "drivers", "constructors"],
    "fact_championships": ["race_results"],
    "fact_championships_enriched": ["fact_championships", "drivers", "constructors"],
    "fact_championship_progression": ["race_results", "drivers", "constructors"],
    "fact_championship_margin": ["race_results", "drivers"],
    "fact_champion_win_share": ["race_results", "drivers"],
    "fact_driver_career_archetypes": ["race_results", "fact_championships", "drivers"],
    "fact_podium_diversity_index": ["race_results"],
    "fact_fumble_index": ["race_results", "drivers"],
    "fact_driver_dynasty_enhanced": ["fact_championships", "drivers"],
    "fact_constructor_dynasty_enhanced": ["fact_championships", "constructors"],
    "fact_dynasty_stability_index": ["fact_championships", "constructors"],
    **dict.fromkeys(EXPERIMENTS, ["fact_championships"]),
}


def model_builders(drivers: DataFrame, constructors: DataFrame, races: DataFrame,
                   results: DataFrame, titles: DataFrame) -> dict:
    """Builders of every model, in dependency order, given the stored champions table."""
    from paddock.plans import championships as champ
    from paddock.plans import dynasties as dyn
    from paddock.plans import marts, star

    return {
        "dim_drivers": lambda: star.dim_drivers(drivers),
        "dim_constructors": lambda: star.dim_constructors(constructors),
        "dim_races": lambda: star.dim_races(races),
        "fact_results": lambda: star.fact_results(results),
        "fact_results_enriched": lambda: champ.fact_results_enriched(results, drivers, constructors),
        "fact_championships": lambda: titles,
        "fact_championships_enriched":
            lambda: champ.fact_championships_enriched(titles, drivers, constructors),
        "fact_championship_progression":
            lambda: champ.fact_championship_progression(results, drivers, constructors),
        "fact_championship_margin": lambda: champ.fact_championship_margin(results, drivers),
        "fact_champion_win_share": lambda: champ.fact_champion_win_share(results, drivers),
        "fact_driver_career_archetypes":
            lambda: marts.fact_driver_career_archetypes(results, titles, drivers),
        "fact_podium_diversity_index": lambda: marts.fact_podium_diversity_index(results),
        "fact_fumble_index": lambda: marts.fact_fumble_index(results, drivers),
        "fact_driver_dynasty_enhanced": lambda: dyn.fact_driver_dynasty_enhanced(titles, drivers),
        "fact_constructor_dynasty_enhanced":
            lambda: dyn.fact_constructor_dynasty_enhanced(titles, constructors),
        "fact_dynasty_stability_index":
            lambda: dyn.fact_dynasty_stability_index(titles, constructors),
        "fact_driver_titles": lambda: dyn.fact_driver_titles(titles),
        "fact_driver_titles_by_decade": lambda: dyn.fact_driver_titles_by_decade(titles),
        "fact_driver_titles_ranked": lambda: dyn.fact_driver_titles_ranked(titles),
        "fact_driver_dynasties_5yr": lambda: dyn.fact_driver_dynasties_5yr(titles),
        "fact_driver_dynasty_summary": lambda: dyn.fact_driver_dynasty_summary(titles),
    }


def lineage(name: str) -> set[str]:
    """The loaded tables that a model is made from, directly or through other models."""
    if name not in MODEL_INPUTS:
        return {name}
    return set().union(*map(lineage, MODEL_INPUTS[name]))


def source_stamp(name: str, tables: dict[str, list[Part]]) -> str:
    """Names the content of the loaded tables behind a model; it changes when one of them gains rows."""
    parts = sorted(part.version for table in lineage(name) for part in tables[table])
    return hashlib.sha256(" ".join(parts).encode()).hexdigest()[:32]


def build_models(home: Releases, tables: dict[str, list[Part]], names: list[str], raw: dict[str, DataFrame],
                 parallel_models: int = 4) -> list[str]:
    """Store new versions of the named models whose sources changed and enter them in ``tables``.

    A model whose loaded tables are those it was built from is left as it is.
    The champions table comes first, so its consumers read the stored table.
    Returns the names of the models built.
    """
    from paddock.plans import championships as champ

    stamps = {name: source_stamp(name, tables) for name in {*names, "fact_championships"}} if tables else {}
    stale = [n for n in stamps if n not in tables or tables[n][0].made_from != stamps[n]]

    def store(name: str, df: DataFrame) -> None:
        tables[name] = [home.write(name, df, PARTITIONED.get(name, ()), stamps[name])]

    if "fact_championships" in stale:
        store("fact_championships", champ.fact_championships(raw["race_results"]))
    builders = model_builders(raw["drivers"], raw["constructors"], raw["races"], raw["race_results"],
                              home.load(tables["fact_championships"]))
    # Models are independent once the champions table is stored, so several
    # build at once; the scheduler shares the executors between their jobs.
    with ThreadPoolExecutor(max_workers=parallel_models) as pool:
        list(pool.map(lambda name: store(name, builders[name]()), [n for n in stale if n != "fact_championships"]))
    return stale


def check_models(home: Releases, tables: dict[str, list[Part]], raw: dict[str, DataFrame]) -> list:
    """Run the sixteen data tests on what was built, enter them as ``data_tests`` and return their rows."""
    from paddock.plans import quality

    built = {name: home.load(tables[name]) for name in DIMENSIONS}
    suite = quality.check_suite(raw["drivers"], raw["constructors"], raw["races"], raw["race_results"], built)
    tables["data_tests"] = [home.write("data_tests", suite)]
    return home.load(tables["data_tests"]).collect()


def refresh_warehouse(spark: SparkSession, drivers: DataFrame, constructors: DataFrame,
                      races: DataFrame, results: DataFrame, target_root: str,
                      experiments: bool = False, parallel_models: int = 4,
                      fail_on_tests: bool = False) -> tuple[DataFrame, list]:
    """Rebuild staging views, dimensions, the base fact and the marts as a release under ``target_root``.

    Every model is built anew.  The sixteen data tests then read what was built;
    their rows are the release's ``data_tests``.  Readers keep the release
    before until all of it is stored.  Each table is published as a view of its
    name.  With ``fail_on_tests`` a failed test raises ``DataQualityError``; the
    release stays either way.

    Returns ``(table_name, row_count)`` rows and the collected test rows.
    """
    from paddock.plans import quality, star

    star.publish_staging(drivers, constructors, races, results)
    home, names = Releases(spark, target_root), DIMENSIONS + DEFAULT_MARTS + (EXPERIMENTS if experiments else [])
    raw = {"drivers": drivers, "constructors": constructors, "races": races, "race_results": results}
    # The given tables are not kept here, so a stamp of this run stands for their content.
    given = {name: [Part(name, uuid.uuid4().hex, "", 0)] for name in raw}
    tables = dict(given)
    build_models(home, tables, names, raw, parallel_models)
    checks = check_models(home, tables, raw)
    home.publish({name: parts for name, parts in tables.items() if name not in given})
    home.attach()
    if fail_on_tests:
        quality.require_passed(checks)
    summary = spark.createDataFrame([(name, tables[name][0].row_count) for name in names],
                                    "table_name string, row_count bigint")
    return summary, checks


# The whole run into a lasting warehouse ------------------------------------------

LAYERS = ("raw", "staging", "marts")


def start(home: Releases, given: dict[str, DataFrame]) -> dict[str, list[Part]]:
    """The tables of the newest release; a new warehouse starts from the ``given`` ones."""
    tables = home.tables()
    for name, df in given.items():
        if name not in tables:
            tables[name] = [home.write(name, df, PARTITIONED.get(name, ()))]
    return tables


def load_pages(home: Releases, tables: dict[str, list[Part]], pages: DataFrame) -> None:
    """Load landed pages in order; tables that gain rows get another part."""
    for endpoint, table in ingest.ENDPOINT_TABLE.items():
        result = ingest.load(pages, home.load(tables[table]), endpoint)
        added = home.write(table, result.new_rows, PARTITIONED.get(table, ()))
        if added.row_count:
            tables[table] = [*tables[table], added]


def warehouse_run(spark: SparkSession, given: dict[str, DataFrame], pages: DataFrame, target_root: str,
                  layers=LAYERS, experiments: bool = False, fail_on_tests: bool = False,
                  database: str | None = None) -> DataFrame:
    """Load landed pages, rebuild the models from the loaded tables and test what was built.

    The warehouse lives under ``target_root`` as numbered releases.  A new one
    starts from the ``given`` tables; a later run starts from what the earlier one
    left, appends new keys only, and rebuilds the models whose tables gained
    rows.  ``layers`` picks what is done: ``raw`` loads, ``staging`` publishes the
    staging views, ``marts`` builds and tests the models.  All of it becomes
    visible at once at the end, as views of this session and, given a
    ``database``, of the catalogue.  Failed fetches and failed tests leave every
    table in place; ``fail_on_tests`` makes failed tests raise at the end.

    Returns (layer, table_name, row_count) for every table of the chosen layers.
    """
    from paddock.plans import quality, star

    home = Releases(spark, target_root)
    tables, rows, checks = start(home, given), [], []
    if "raw" in layers:
        load_pages(home, tables, pages)
        rows += [("raw", name, sum(part.row_count for part in tables[name])) for name in given]
    raw = {name: home.load(tables[name]) for name in given}
    if "staging" in layers:
        staged = star.publish_staging(raw["drivers"], raw["constructors"], raw["races"], raw["race_results"])
        rows += [("staging", name, df.count()) for name, df in staged.items()]
    if "marts" in layers:
        names = DIMENSIONS + DEFAULT_MARTS + (EXPERIMENTS if experiments else [])
        build_models(home, tables, names, raw)
        checks = check_models(home, tables, raw)
        rows += [("marts", name, tables[name][0].row_count) for name in names]
    home.publish(tables)
    home.attach()
    if database:
        home.declare(database)
    if fail_on_tests:
        quality.require_passed(checks)
    return spark.createDataFrame(rows, "layer string, table_name string, row_count bigint")


def warehouse_releases(spark: SparkSession, given: dict[str, DataFrame], pages: DataFrame, target_root: str,
                       database: str | None = None) -> DataFrame:
    """One release for the ``given`` tables and one after the load of every fetch run, with what each changed.

    Releases are labelled with their run.  A later call under the same
    ``target_root`` adds those of new runs only.  See ``release_changes`` for the
    columns.
    """
    home, names = Releases(spark, target_root), DIMENSIONS + DEFAULT_MARTS
    done = {row.label for row in home.manifest().select("label").distinct().collect()}
    runs = sorted(row.run_id for row in pages.select("run_id").distinct().collect())
    for run in [None, *runs]:
        if run in done:
            continue
        tables = start(home, given)
        if run is not None:
            load_pages(home, tables, pages.where(F.col("run_id") == run))
        build_models(home, tables, names, {name: home.load(tables[name]) for name in given})
        home.publish(tables, run)
    if database:
        home.declare(database)
    return release_changes(home, names)


def release_changes(home: Releases, names: list[str]) -> DataFrame:
    """Rows that every release added to and removed from each of the named tables.

    Rows compare over all columns: nulls equal each other, repeated rows count as
    often as they occur, doubles compare to 6 places.  A table carried over
    from the release before is not read.
    Returns (release, run_id, table_name, row_count, rows_added, rows_removed, rebuilt).
    """
    labels = dict(home.manifest().select("release", "label").distinct().collect())
    changes, known, before = [], [], {}
    for number in sorted(labels):
        tables = home.tables(number)
        for name in names:
            count = sum(part.row_count for part in tables[name])
            fixed = (number, labels[number], name, count)
            if name not in before:
                known.append((*fixed, count, 0, True))
            elif before[name] == tables[name]:
                known.append((*fixed, 0, 0, False))
            else:
                changes.append(_difference(home.load(before[name]), home.load(tables[name])).select(
                    *[F.lit(value).alias(column) for value, column in zip(fixed, ("release", "run_id", "table_name", "row_count"))],
                    "rows_added", "rows_removed", F.lit(True).alias("rebuilt")))
        before = tables
    schema = ("release int, run_id string, table_name string, row_count bigint, rows_added bigint, "
              "rows_removed bigint, rebuilt boolean")
    return reduce(DataFrame.unionByName, changes, home.spark.createDataFrame(known, schema)).to(
        home.spark.createDataFrame([], schema).schema)


def _difference(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row with the number of rows that only ``after`` and only ``before`` has."""
    def signed(df: DataFrame, sign: int) -> DataFrame:
        columns = [F.round(f"`{name}`", 6).alias(name) if kind == "double" else F.col(f"`{name}`") for name, kind in df.dtypes]
        return df.select(F.struct(*columns).alias("row"), F.lit(sign).alias("sign"))
    surplus = signed(after, 1).unionByName(signed(before, -1)).groupBy("row").agg(F.sum("sign").alias("n"))
    return surplus.agg(F.coalesce(F.sum(F.greatest("n", F.lit(0))), F.lit(0)).alias("rows_added"),
                       F.coalesce(F.sum(F.greatest(-F.col("n"), F.lit(0))), F.lit(0)).alias("rows_removed"))


# Incremental champions refresh ---------------------------------------------------

TITLES = ("series_id string, season int, decade int, driver_id string, constructor_id string, "
          "total_driver_titles bigint, total_constructor_titles bigint")
RUNS = "run int"


def read_titles(spark: SparkSession, titles_path: str) -> DataFrame:
    """The stored champions table; declared types keep numeric series ids text."""
    return spark.read.schema(TITLES).parquet(titles_path).select(
        "series_id", "season", "decade", "driver_id", "constructor_id", "total_driver_titles",
        "total_constructor_titles")


def refresh_champions(spark: SparkSession, titles_path: str, results_after: DataFrame,
                      new_rows: DataFrame) -> DataFrame:
    """Bring a stored champions table up to date after a results load.

    Only series seasons that gained rows are recomputed (the loaded results are
    cut to those seasons with a semi-join before aggregating).  All-time title
    counts are recounted over the merged table, which holds one row per series
    season.  Only ``series_id`` partitions whose rows changed are rewritten,
    with dynamic partition overwrite.
    """
    from paddock.plans import championships as champ

    season = ["series_id", "season"]
    old = read_titles(spark, titles_path)
    touched = new_rows.select(*season).distinct()
    fresh = champ.fact_championships(results_after.join(touched, season, "left_semi"))
    merged = (old.join(touched, season, "left_anti")
              .select(*season, "decade", "driver_id", "constructor_id")
              .unionByName(fresh.select(*season, "decade", "driver_id", "constructor_id")))
    recounted = merged.select(
        *season, "decade", "driver_id", "constructor_id",
        F.when(F.col("driver_id").isNotNull(), F.count("*").over(Window.partitionBy("driver_id")))
        .cast("bigint").alias("total_driver_titles"),
        F.when(F.col("constructor_id").isNotNull(), F.count("*").over(Window.partitionBy("constructor_id")))
        .cast("bigint").alias("total_constructor_titles"))
    changed_series = (recounted.exceptAll(old).select("series_id").distinct())
    rewrite = recounted.join(changed_series, "series_id", "left_semi")
    # Materialise before overwriting: the new rows are derived from the table being replaced.
    rewrite = checkpoint(rewrite)
    (rewrite.repartition("series_id").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("series_id").parquet(titles_path))
    return read_titles(spark, titles_path)


def load_and_refresh_champions(spark: SparkSession, results: DataFrame, pages: DataFrame,
                               target_root: str) -> DataFrame:
    """Load landed results pages and bring the champions table under ``target_root`` up to date.

    Every run appends its new rows to a folder of its own, named by the number of
    runs before it, so they are told apart from those of earlier runs.  A
    refresh that broke off is made good by the next run, as a run only counts
    once the champions table holds its rows.
    """
    from paddock.plans import championships as champ

    titles_path = _join(target_root, "fact_championships")
    added_path, done_path = _join(target_root, "race_results_added"), _join(target_root, "runs")
    done = read_or_empty(spark, done_path, RUNS).count()
    run_path = _join(added_path, f"run={done}")
    earlier = read_or_empty(spark, added_path, schemas.RACE_RESULTS).select(*schemas.RACE_RESULTS.fieldNames())
    stored = results.unionByName(earlier)
    if not is_stored(spark, titles_path):
        (champ.fact_championships(stored).repartition("series_id").write.mode("overwrite")
         .partitionBy("series_id").parquet(titles_path))
    load = ingest.load(pages, stored, "results")
    ingest.commit(load.new_rows, run_path, "race_results")
    appended = ingest.read_appended(spark, run_path, "race_results")
    after = results.unionByName(
        read_or_empty(spark, added_path, schemas.RACE_RESULTS).select(*schemas.RACE_RESULTS.fieldNames()))
    titles = refresh_champions(spark, titles_path, after, appended)
    spark.createDataFrame([(done,)], RUNS).write.mode("append").parquet(done_path)
    return titles


def export_marts_jdbc(spark: SparkSession, built_root: str, url: str, properties: dict,
                      schema: str | None = None, experiments: bool = False) -> list[str]:
    """Copy the built dimensions, base fact and marts from ``built_root`` to a database."""
    from paddock.sources import jdbc

    names = DIMENSIONS + DEFAULT_MARTS + (EXPERIMENTS if experiments else [])
    home = Releases(spark, built_root)
    tables = {n: home.read(n) for n in names}
    return jdbc.export_tables(tables, url, properties, schema)


def read_dimensions_jdbc(spark: SparkSession, url: str, properties: dict, parts: int = 4,
                         schema: str | None = None) -> dict[str, DataFrame]:
    """Read the three dimensions back from a database, split into parallel scans by key."""
    from paddock.sources import jdbc

    keys = {"dim_drivers": "driver_id", "dim_constructors": "constructor_id", "dim_races": "race_id"}
    out = {}
    for name, key in keys.items():
        table = f"{schema}.{name}" if schema else name
        out[name] = jdbc.read_table(spark, url, table, properties,
                                    predicates=jdbc.hash_predicates(key, parts))
    return out
