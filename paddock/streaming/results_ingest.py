"""Continuous results loading from landed pages.

Pages stream in any order and batch split, with duplicates and late rows.
Each micro-batch:

1. appends its results pages to a landing table partitioned by year
   (duplicates are harmless: every later step collapses identical pages);
2. for the series seasons the batch touched, re-derives the loaded rows from
   all landed pages of those seasons with the batch load's rules, applying a
   fetch only once every page up to its empty page has landed;
3. replaces the rows of those seasons in the added-rows table and in the
   quarantine table.

A series season's rows only ever depend on pages of that series season (the
race key embeds both), so recomputing the touched seasons gives the same
rows as a batch load over everything landed so far, and replaying a batch
after a failure replaces the same rows.  The starting table is never
modified; the loaded table is the starting table plus the added rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock import schemas
from paddock.operators.keyed_append import insert_if_absent
from paddock.plans import ingest
from paddock.session import checkpoint as keep
from paddock.sources.pages import complete_attempts, explode_pages, page_log, sent_if_short, successful_attempts
from paddock.streaming.aggregates import STORED_BY, _run, read_stream
from paddock.streaming.sinks import read_or_empty, upsert_batch
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

SEASON = ["series_id", "season"]
QUARANTINE = StructType([
    StructField("run_id", StringType()), StructField("series_id", StringType()),
    StructField("season", IntegerType()), StructField("page_offset", IntegerType()),
    StructField("race_index", IntegerType()), StructField("result_index", IntegerType()),
    StructField("driver_id", StringType()), StructField("reason", StringType())])


def run_results_ingest(spark: SparkSession, pages_path: str, start_results: DataFrame,
                       state_root: str, checkpoint: str, available_now: bool = True,
                       files_per_trigger: int | None = None):
    """Load the pages that land under ``pages_path``; fetches wait until all their pages are there."""
    def process(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        pages = batch.where(F.col("endpoint") == "results").where(
            F.col("series_id").isNotNull() & F.col("season").isNotNull())
        pages.write.mode("append").partitionBy(*STORED_BY).parquet(f"{state_root}/landing")
        _derive(session, start_results, state_root, pages.select(*SEASON).distinct(), require_complete=True)

    stream = read_stream(spark, pages_path, schemas.API_PAGES, files_per_trigger)
    return _run(stream.writeStream.foreachBatch(process), checkpoint, available_now)


def _derive(session: SparkSession, start_results: DataFrame, state_root: str, seasons: DataFrame,
            require_complete: bool) -> None:
    """Rebuild the added and quarantined rows of some series seasons from all their landed pages."""
    # A row per series is short enough to be sent to every task, so the pages stay in place.
    years = keep(seasons.groupBy("series_id").agg(F.collect_set("season").alias("_years")))
    landed = (session.read.schema(schemas.API_PAGES).parquet(f"{state_root}/landing")
              .join(sent_if_short(years), "series_id").where(F.array_contains("_years", F.col("season")))
              .select(*schemas.API_PAGES.fieldNames()))
    v = ingest.validate(landed, "results", require_complete=require_complete)
    rows = insert_if_absent(ingest.candidates(v, "results"), start_results,
                            schemas.KEYS["race_results"], F.col("_order"))
    upsert_batch(session, rows, f"{state_root}/added", schemas.RACE_RESULTS, SEASON, STORED_BY)
    bad = v.invalid.select(
        "run_id", "series_id", "season", "page_offset", F.col("race_index").cast("int"),
        F.col("result_index").cast("int"), "driver_id", "reason")
    upsert_batch(session, bad, f"{state_root}/quarantine", QUARANTINE, SEASON, STORED_BY)


def settle_incomplete(spark: SparkSession, start_results: DataFrame, state_root: str) -> None:
    """Apply the fetches that still wait for a page, once no more pages will come.

    From then on the batch load's rule holds: the pages that did arrive count.
    """
    landed = read_or_empty(spark, f"{state_root}/landing", schemas.API_PAGES)
    log = page_log(explode_pages(landed, "results"))
    ended = successful_attempts(log)
    waiting = (ended.join(complete_attempts(log, ended).select("fetch_id"), "fetch_id", "left_anti")
               .select(*SEASON).distinct())
    _derive(spark, start_results, state_root, waiting, require_complete=False)


def loaded_table(spark: SparkSession, start_results: DataFrame, state_root: str) -> DataFrame:
    """The starting results plus every row the stream added."""
    added = read_or_empty(spark, f"{state_root}/added", schemas.RACE_RESULTS)
    return start_results.unionByName(added.select(*schemas.RACE_RESULTS.fieldNames()))


def quarantined(spark: SparkSession, state_root: str) -> DataFrame:
    return read_or_empty(spark, f"{state_root}/quarantine", QUARANTINE).select(
        *QUARANTINE.fieldNames())
