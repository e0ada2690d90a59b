"""Entry points: one ``(spark, root) -> DataFrame`` function per job.

``root`` is a warehouse folder holding ``drivers``, ``constructors``,
``races``, ``race_results`` and ``api_pages`` as Parquet.  Each function reads
the tables it needs and returns the job's result.  Plain reports stay lazy;
loads, refreshes and streams write under the shared folder when called, and
iterative or learned jobs (ratings, graphs, models) run their rounds or fit
when called and return the final result.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from paddock.plans import (analyses, careers, conforming, fetched_results, forecasts, graphs, ingest, insights,
                           learning, marts, page_fields, quality, ratings, sketches, standings, star, warehouse)
from paddock.plans import championships as champ
from paddock.plans import dynasties as dyn
from paddock.session import scratch_path, shared_dir
from paddock.sources.tables import Warehouse
from paddock.streaming import aggregates as streams
from paddock.streaming import results_ingest as results_stream


def _wh(spark: SparkSession, root: str) -> Warehouse:
    return Warehouse(spark, root)


# Star schema -----------------------------------------------------------------

def dim_drivers(spark: SparkSession, root: str) -> DataFrame:
    return star.dim_drivers(_wh(spark, root).drivers)


def dim_constructors(spark: SparkSession, root: str) -> DataFrame:
    return star.dim_constructors(_wh(spark, root).constructors)


def dim_races(spark: SparkSession, root: str) -> DataFrame:
    return star.dim_races(_wh(spark, root).races)


def fact_results(spark: SparkSession, root: str) -> DataFrame:
    return star.fact_results(_wh(spark, root).results)


# Championship marts ----------------------------------------------------------

def fact_results_enriched(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return champ.fact_results_enriched(w.results, w.drivers, w.constructors)


def fact_championships(spark: SparkSession, root: str) -> DataFrame:
    return champ.fact_championships(_wh(spark, root).results)


def fact_championships_enriched(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return champ.fact_championships_enriched(champ.fact_championships(w.results), w.drivers,
                                             w.constructors)


def fact_championship_progression(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return champ.fact_championship_progression(w.results, w.drivers, w.constructors)


def fact_championship_margin(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return champ.fact_championship_margin(w.results, w.drivers)


def fact_champion_win_share(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return champ.fact_champion_win_share(w.results, w.drivers)


# Driver and season marts -------------------------------------------------------

def fact_driver_career_archetypes(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return marts.fact_driver_career_archetypes(w.results, champ.fact_championships(w.results),
                                               w.drivers)


def fact_podium_diversity_index(spark: SparkSession, root: str) -> DataFrame:
    return marts.fact_podium_diversity_index(_wh(spark, root).results)


def fact_fumble_index(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return marts.fact_fumble_index(w.results, w.drivers)


# Dynasties and title experiments -----------------------------------------------

def _titles(spark: SparkSession, root: str) -> DataFrame:
    return champ.fact_championships(_wh(spark, root).results)


def fact_driver_dynasty_enhanced(spark: SparkSession, root: str) -> DataFrame:
    return dyn.fact_driver_dynasty_enhanced(_titles(spark, root), _wh(spark, root).drivers)


def fact_constructor_dynasty_enhanced(spark: SparkSession, root: str) -> DataFrame:
    return dyn.fact_constructor_dynasty_enhanced(_titles(spark, root),
                                                 _wh(spark, root).constructors)


def fact_dynasty_stability_index(spark: SparkSession, root: str) -> DataFrame:
    return dyn.fact_dynasty_stability_index(_titles(spark, root), _wh(spark, root).constructors)


def fact_driver_titles(spark: SparkSession, root: str) -> DataFrame:
    return dyn.fact_driver_titles(_titles(spark, root))


def fact_driver_titles_by_decade(spark: SparkSession, root: str) -> DataFrame:
    return dyn.fact_driver_titles_by_decade(_titles(spark, root))


def fact_driver_titles_ranked(spark: SparkSession, root: str) -> DataFrame:
    return dyn.fact_driver_titles_ranked(_titles(spark, root))


def fact_driver_dynasties_5yr(spark: SparkSession, root: str) -> DataFrame:
    return dyn.fact_driver_dynasties_5yr(_titles(spark, root))


def fact_driver_dynasty_summary(spark: SparkSession, root: str) -> DataFrame:
    return dyn.fact_driver_dynasty_summary(_titles(spark, root))


# Analyses ----------------------------------------------------------------------

def top_drivers_by_points(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return analyses.top_drivers_by_points(w.results, w.drivers)


def constructor_season_points(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return analyses.constructor_season_points(w.results, w.constructors)


def top_drivers_by_wins(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return analyses.top_drivers_by_wins(w.results, w.drivers)


def avg_points_per_race(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return analyses.avg_points_per_race(w.results, w.drivers)


def races_by_country(spark: SparkSession, root: str) -> DataFrame:
    return analyses.races_by_country(_wh(spark, root).races)


def top_constructors_by_wins(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return analyses.top_constructors_by_wins(w.results, w.constructors)


# Standings and careers ---------------------------------------------------------

def driver_season_standings(spark: SparkSession, root: str) -> DataFrame:
    return standings.driver_season_standings(_wh(spark, root).results)


def constructor_season_standings(spark: SparkSession, root: str) -> DataFrame:
    return standings.constructor_season_standings(_wh(spark, root).results)


def driver_form_trend(spark: SparkSession, root: str) -> DataFrame:
    return standings.driver_form_trend(_wh(spark, root).results)


def driver_career_summary(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return standings.driver_career_summary(w.results, w.drivers)


def teammate_head_to_head(spark: SparkSession, root: str) -> DataFrame:
    return standings.teammate_head_to_head(_wh(spark, root).results)


# Data tests --------------------------------------------------------------------

def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return quality.check_not_null(w.drivers, w.constructors, w.races, w.results)


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return quality.check_unique(w.drivers, w.constructors, w.races)


def check_relationships(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return quality.check_relationships(w.results, w.drivers, w.constructors, w.races)


def check_suite(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return quality.check_suite(w.drivers, w.constructors, w.races, w.results)


# Reports -----------------------------------------------------------------------

def rescored_championships(spark: SparkSession, root: str) -> DataFrame:
    return insights.rescored_championships(_wh(spark, root).results)


def race_win_streaks(spark: SparkSession, root: str) -> DataFrame:
    return insights.race_win_streaks(_wh(spark, root).results)


def circuit_winners(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return insights.circuit_winners(w.results, w.races)


def season_attrition(spark: SparkSession, root: str) -> DataFrame:
    return insights.season_attrition(_wh(spark, root).results)


def status_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return insights.status_breakdown(_wh(spark, root).results)


def driver_age_at_first_win(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return insights.driver_age_at_first_win(w.results, w.races, w.drivers)


def constructor_win_concentration(spark: SparkSession, root: str) -> DataFrame:
    return insights.constructor_win_concentration(_wh(spark, root).results)


def calendar_result_gaps(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return insights.calendar_result_gaps(w.races, w.results)


def namesake_drivers(spark: SparkSession, root: str) -> DataFrame:
    return insights.namesake_drivers(_wh(spark, root).drivers)


def title_clinch_round(spark: SparkSession, root: str) -> DataFrame:
    return insights.title_clinch_round(_wh(spark, root).results)


def nationality_season_mix(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return insights.nationality_season_mix(w.results, w.drivers)


# Loads from landed pages -------------------------------------------------------

def _load_and_commit(spark: SparkSession, root: str, endpoint: str) -> DataFrame:
    """Load one endpoint, append its new rows to a copy-on-write location of the
    table under the shared folder, and return the table after the load.

    For a warehouse that later runs go on from, use ``warehouse_run``.
    """
    w = _wh(spark, root)
    table = ingest.ENDPOINT_TABLE[endpoint]
    stored = w.table(table)
    result = ingest.load(w.pages, stored, endpoint)
    path = scratch_path(spark, table)
    ingest.commit(result.new_rows, path, table)
    return stored.unionByName(ingest.read_appended(spark, path, table))


def load_results(spark: SparkSession, root: str) -> DataFrame:
    """race_results after loading the landed results pages (writes the appended rows)."""
    return _load_and_commit(spark, root, "results")


def load_races(spark: SparkSession, root: str) -> DataFrame:
    return _load_and_commit(spark, root, "races")


def load_drivers(spark: SparkSession, root: str) -> DataFrame:
    return _load_and_commit(spark, root, "drivers")


def load_constructors(spark: SparkSession, root: str) -> DataFrame:
    return _load_and_commit(spark, root, "constructors")


def ingest_all(spark: SparkSession, root: str) -> DataFrame:
    """Load drivers, constructors, races and results in that order; one summary row per table."""
    w = _wh(spark, root)
    out = warehouse.ingest_all(spark, w.pages, {t: w.table(t) for t in ingest.ENDPOINT_TABLE.values()},
                               scratch_path(spark, "ingest"))
    return out


def load_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per fetch of every endpoint: outcome, records processed and rows inserted."""
    w = _wh(spark, root)
    loads = ingest.load_all(w.pages, {t: w.table(t) for t in ingest.ENDPOINT_TABLE.values()})
    parts = [ld.fetches for ld in loads.values()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def envelope_extract(spark: SparkSession, root: str) -> DataFrame:
    return ingest.envelope_extract(_wh(spark, root).pages)


def season_fetch_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return ingest.season_fetch_outcomes(_wh(spark, root).pages)


def quarantined_records(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    ld = ingest.load(w.pages, w.results, "results")
    return ingest.quarantined_records(ld)


def ignored_corrections(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    ld = ingest.load(w.pages, w.results, "results")
    return ingest.ignored_corrections(ld, w.results)


def results_details(spark: SparkSession, root: str) -> DataFrame:
    return fetched_results.results_details(_wh(spark, root).pages)


def results_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return fetched_results.results_reconciliation(w.pages, w.results)


def results_history(spark: SparkSession, root: str, earlier: str | None = None) -> DataFrame:
    """Every version of each result over the fetch runs (writes the history table).

    ``earlier`` is the folder of a history to add the landed runs to; without it
    the history starts from the stored results.
    """
    w = _wh(spark, root)
    history = spark.read.parquet(earlier) if earlier else fetched_results.first_versions(w.results)
    path = scratch_path(spark, "results-history")
    fetched_results.extend_history(history, w.pages).write.parquet(path)
    return spark.read.parquet(path)


def conformed_results(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return conforming.conformed_results(w.results, w.drivers, w.constructors)


# Warehouse refresh ---------------------------------------------------------------

def refresh_warehouse(spark: SparkSession, root: str, experiments: bool = False,
                      target: str | None = None, fail_on_tests: bool = False) -> DataFrame:
    """Rebuild every default model, then run the data tests on what was built (writes tables).

    The result is the next release under ``target``; without a target a new
    folder under the shared one is used.  Each table is published as a view of
    its name, and the test results are stored beside the tables as
    ``data_tests``.  Returns the row count of each built table.
    """
    w = _wh(spark, root)
    summary, _ = warehouse.refresh_warehouse(
        spark, w.drivers, w.constructors, w.races, w.results, target or scratch_path(spark, "warehouse"),
        experiments, fail_on_tests=fail_on_tests)
    return summary


def warehouse_run(spark: SparkSession, root: str, target: str | None = None, **choices) -> DataFrame:
    """Load landed pages into a lasting warehouse, rebuild its models and test them.

    ``target`` is the warehouse's folder; by default each input folder has its own
    under the shared one.  A second run on the same pages inserts nothing.
    ``choices`` are those of ``plans.warehouse.warehouse_run``: the layers, the
    experiments, and whether failed tests raise.
    """
    w = _wh(spark, root)
    own = f"{shared_dir(spark)}/paddock/warehouse-{hashlib.sha256(root.encode()).hexdigest()[:16]}"
    given = {table: w.table(table) for table in ingest.ENDPOINT_TABLE.values()}
    return warehouse.warehouse_run(spark, given, w.pages, target or own, **choices)


def warehouse_releases(spark: SparkSession, root: str, target: str | None = None,
                       database: str | None = None) -> DataFrame:
    """A numbered release of the models for the stored tables and after each fetch run, with what each changed.

    Readers switch to a release at once and keep the earlier ones by number (see
    ``sources.releases``); with a ``database``, every session of the catalogue
    finds the newest tables by name.  Models whose tables gained no rows are
    carried over.  Without a ``target`` a new folder under the shared one is used.
    """
    w = _wh(spark, root)
    given = {table: w.table(table) for table in ingest.ENDPOINT_TABLE.values()}
    return warehouse.warehouse_releases(spark, given, w.pages, target or scratch_path(spark, "releases"), database)


def incremental_mart_refresh(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Champions table kept current through a results load by recomputing only the
    series seasons that gained rows (writes tables).

    ``target`` holds the champions table and the rows loaded so far.  The first run
    there builds the table; later ones start from it and aggregate no season that
    gained nothing.  Without a target a new folder under the shared one is used.
    """
    w = _wh(spark, root)
    base = target or scratch_path(spark, "incremental")
    return warehouse.load_and_refresh_champions(spark, w.results, w.pages, base)


# Streams -------------------------------------------------------------------------

def stream_results_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Run the streaming results load over the landed pages until caught up; returns
    race_results after it (writes tables and a checkpoint)."""
    w = _wh(spark, root)
    state = scratch_path(spark, "stream-results")
    results_stream.run_results_ingest(spark, streams.table_files(root, "api_pages"), w.results, state,
                                      f"{state}/_checkpoint")
    results_stream.settle_incomplete(spark, w.results, state)
    return results_stream.loaded_table(spark, w.results, state)


def stream_live_standings(spark: SparkSession, root: str) -> DataFrame:
    state = scratch_path(spark, "stream-standings")
    streams.run_live_standings(spark, streams.table_files(root, "race_results"), f"{state}/table",
                               f"{state}/_checkpoint")
    return streams.read_standings(spark, f"{state}/table")


def stream_race_winners(spark: SparkSession, root: str) -> DataFrame:
    state = scratch_path(spark, "stream-winners")
    streams.run_race_winners(spark, streams.table_files(root, "race_results"), f"{state}/table",
                             f"{state}/_checkpoint")
    return streams.read_race_winners(spark, f"{state}/table")


def stream_page_error_counts(spark: SparkSession, root: str) -> DataFrame:
    state = scratch_path(spark, "stream-page-errors")
    streams.run_page_error_counts(spark, streams.table_files(root, "api_pages"), f"{state}/table",
                                  f"{state}/_checkpoint")
    return streams.read_page_error_counts(spark, f"{state}/table")


# Graphs, ratings and sketches ------------------------------------------------------

def driver_beat_pagerank(spark: SparkSession, root: str) -> DataFrame:
    return graphs.driver_beat_pagerank(_wh(spark, root).results)


def teammate_components(spark: SparkSession, root: str) -> DataFrame:
    return graphs.driver_teammate_components(_wh(spark, root).results)


def approx_distinct_drivers(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_distinct_drivers(_wh(spark, root).results)


def approx_points_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_points_quantiles(_wh(spark, root).results)


def approx_top_winners(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_top_winners(_wh(spark, root).results)


def driver_elo_ratings(spark: SparkSession, root: str) -> DataFrame:
    return ratings.driver_elo_ratings(_wh(spark, root).results)


def driver_strength_bradley_terry(spark: SparkSession, root: str) -> DataFrame:
    return ratings.driver_strength_bradley_terry(_wh(spark, root).results)


# Learned models ----------------------------------------------------------------------

def dnf_risk_model(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return learning.dnf_risk_model(w.results, w.races, w.drivers)


def podium_predictor(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return learning.podium_predictor(w.results, w.races, w.drivers)


def driver_career_clusters(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return learning.driver_career_clusters(w.results, champ.fact_championships(w.results))


def points_system_by_season(spark: SparkSession, root: str) -> DataFrame:
    """Points scale used by each series season, per classified position."""
    return insights.points_system_by_season(_wh(spark, root).results)


def title_odds(spark: SparkSession, root: str) -> DataFrame:
    """Chance of every driver to win each championship still running."""
    w = _wh(spark, root)
    return forecasts.title_odds(w.results, w.races)


def driver_car_split(spark: SparkSession, root: str) -> DataFrame:
    """How good drivers and the cars they had were, told apart over all series and seasons."""
    return forecasts.driver_car_split(_wh(spark, root).results)


# Careers, circuits and pages -------------------------------------------------------

def driver_team_stints(spark: SparkSession, root: str) -> DataFrame:
    return careers.driver_team_stints(_wh(spark, root).results)


def driver_ageing_curve(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return careers.driver_ageing_curve(w.results, w.drivers)


def driver_double_bookings(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return careers.driver_double_bookings(w.results, w.races)


def grid_advantage_by_circuit(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return careers.grid_advantage_by_circuit(w.pages, w.races)


def page_field_drift(spark: SparkSession, root: str) -> DataFrame:
    return page_fields.page_field_drift(_wh(spark, root).pages)
