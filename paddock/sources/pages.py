"""Landed API pages: parsing, page log, fetch outcomes and record extraction.

A *fetch* is one paged download: ``(run_id, endpoint, series_id, season)``,
where series and season are NULL when the request has none.  A fetch makes up
to three *attempts*; an attempt pages from offset 0 until a page whose record
array is empty.  The successful attempt of a fetch is its lowest attempt whose
pages all have HTTP status 200 and that reached an empty page; its records are
those of the pages before the empty one.

Page bodies are parsed with a declared all-text schema and exploded to one row
per record.  Page-level facts ride along on every row, so the page log and the
attempt outcomes come from a partial aggregation of the exploded rows.  Pages that
landed more than once are reduced to one copy before they are parsed, so records
need no shuffle to tell them apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.schemas import ENDPOINT_PAYLOADS, envelope_schema
from paddock.session import checkpoint

FETCH = ["run_id", "endpoint", "series_id", "season"]
PAGE = [*FETCH, "attempt", "page_offset"]
RECORD_POS = ["race_index", "result_index"]
#: Rows of a table about pages or fetches that are sent to every task; a longer one is joined by a shuffle.
MOST_SENT = 300_000


def fetch_id() -> Column:
    """A string that identifies a fetch; NULL series or season become '~'."""
    return F.concat_ws("/", F.col("run_id"), F.col("endpoint"),
                       F.coalesce(F.col("series_id"), F.lit("~")),
                       F.coalesce(F.col("season").cast("string"), F.lit("~")))


def sent_if_short(df: DataFrame) -> DataFrame:
    """``df``, marked to be sent to every task if it is short, so that the rows it is joined to stay in place."""
    return F.broadcast(df) if df.limit(MOST_SENT + 1).count() <= MOST_SENT else df


def distinct_pages(pages: DataFrame) -> DataFrame:
    """Every landed page once.

    Only pages that landed more than once are shuffled with their bodies.
    """
    place = F.struct(*FETCH, "attempt", "page_offset", "request_url", "http_status")
    repeated = checkpoint(pages.groupBy(place.alias("_page")).count().where("count > 1").select("_page"))
    placed, repeated = pages.withColumn("_page", place), sent_if_short(repeated)
    return (placed.join(repeated, "_page", "left_anti")
            .unionByName(placed.join(repeated, "_page", "left_semi").dropDuplicates(["_page"])).drop("_page"))


def explode_pages(pages: DataFrame, endpoint: str) -> DataFrame:
    """One row per record of each distinct ``endpoint`` page, plus one row with a NULL
    ``record`` for a page without records (error pages, empty arrays).

    Columns: fetch columns, ``fetch_id``, attempt, page_offset, request_url,
    fetched_at, http_status, ``total`` (records announced), ``page_ok`` (status 200 with a readable record
    array), ``page_empty`` (that array is empty), ``race_index``,
    ``result_index`` (0-based positions; ``result_index`` is 0 for endpoints
    with flat records), ``race`` (results only: the race fields) and ``record``.
    """
    table, array, _ = ENDPOINT_PAYLOADS[endpoint]
    p = distinct_pages(pages.where(F.col("endpoint") == F.lit(endpoint)))
    doc = F.from_json(F.col("body"), envelope_schema(endpoint))
    records = F.when(F.col("http_status") == 200, doc["MRData"][table][array])
    p = p.select(*FETCH, fetch_id().alias("fetch_id"), "attempt", "page_offset", "page_limit",
                 "request_url", "fetched_at", "http_status", doc["MRData"]["total"].alias("total"),
                 records.alias("records"))
    p = (p.withColumn("page_ok", (F.col("http_status") == 200) & F.col("records").isNotNull())
         .withColumn("page_empty", F.col("page_ok") & (F.size("records") == 0)))
    meta = [*FETCH, "fetch_id", "attempt", "page_offset", "page_limit", "request_url",
            "fetched_at", "http_status", "total", "page_ok", "page_empty"]
    if endpoint == "results":
        races = p.select(*meta, F.posexplode_outer("records").alias("race_index", "race"))
        out = races.select(*meta, "race_index",
                           F.struct(F.col("race.season").alias("season"),
                                    F.col("race.round").alias("round"),
                                    F.col("race.raceName").alias("raceName"),
                                    F.col("race.date").alias("date")).alias("race"),
                           F.posexplode_outer("race.Results").alias("result_index", "record"))
        return out.withColumn("race", F.when(F.col("race_index").isNotNull(), F.col("race")))
    out = p.select(*meta, F.posexplode_outer("records").alias("race_index", "record"))
    return out.withColumn("result_index", F.when(F.col("record").isNotNull(), F.lit(0)))


def page_log(exploded: DataFrame, reason: Column | None = None) -> DataFrame:
    """One row per distinct landed page: status, readability, emptiness, time and number of records.

    ``reason`` says why a record is invalid; ``invalid`` tells whether the page has such a record.
    """
    held = F.col("record").isNotNull()
    return exploded.groupBy(*PAGE, "fetch_id", "request_url").agg(
        F.max("http_status").alias("http_status"), F.max("page_ok").alias("page_ok"),
        F.max("page_empty").alias("page_empty"), F.max("fetched_at").alias("fetched_at"),
        F.max("page_limit").alias("page_limit"), F.count_if(held).alias("records"),
        F.max(held & (F.lit(False) if reason is None else reason.isNotNull())).alias("invalid"))


def attempt_outcomes(log: DataFrame) -> DataFrame:
    """Per fetch attempt: whether every page is a 200 and where the empty page is."""
    return log.groupBy(*FETCH, "fetch_id", "attempt").agg(
        F.min((F.col("http_status") == 200).cast("int")).alias("all_200"),
        F.min(F.when(F.col("page_ok"), 1).otherwise(0)).alias("all_readable"),
        F.min(F.when(F.col("page_empty") & (F.col("http_status") == 200), F.col("page_offset")))
        .alias("end_offset"))


def successful_attempts(log: DataFrame) -> DataFrame:
    """Per fetch with a successful attempt: that (lowest) attempt, its empty-page
    offset, and whether all of its pages were readable."""
    ok = attempt_outcomes(log).where((F.col("all_200") == 1) & F.col("end_offset").isNotNull())
    best = ok.groupBy(*FETCH, "fetch_id").agg(
        F.min(F.struct("attempt", "end_offset", "all_readable")).alias("s"))
    return best.select(*FETCH, "fetch_id", F.col("s.attempt").alias("attempt"),
                       F.col("s.end_offset").alias("end_offset"),
                       (F.col("s.all_readable") == 1).alias("all_readable"))


def complete_attempts(log: DataFrame, success: DataFrame) -> DataFrame:
    """Successful attempts whose pages before the empty one have all landed.

    Offsets step by the page limit from 0, so an attempt ending at offset
    ``e`` is complete when it holds ``e / limit`` distinct earlier pages.
    """
    pages_before = (log.join(success.select("fetch_id", "attempt", "end_offset"),
                             ["fetch_id", "attempt"])
                    .where(F.col("page_offset") < F.col("end_offset"))
                    .groupBy("fetch_id", "attempt")
                    .agg(F.count_distinct("page_offset").alias("n_pages"),
                         F.max("page_limit").alias("page_limit")))
    s = success.join(pages_before, ["fetch_id", "attempt"], "left")
    expected = F.col("end_offset") / F.coalesce(F.col("page_limit"), F.lit(1))
    return s.where((F.col("end_offset") == 0) | (F.coalesce(F.col("n_pages"), F.lit(0)) == expected))


def fetch_outcomes(log: DataFrame) -> DataFrame:
    """Per fetch: attempts, outcome ('ok' or 'failed'), last status and error pages."""
    per_fetch = log.groupBy(*FETCH, "fetch_id").agg(
        F.count_distinct("attempt").cast("bigint").alias("attempts"),
        F.max_by("http_status", F.struct("fetched_at", "attempt", "page_offset"))
        .alias("last_status"),
        F.count_if(F.col("http_status") != 200).cast("bigint").alias("error_pages"))
    ok = successful_attempts(log).select("fetch_id", F.lit(True).alias("ok"))
    out = per_fetch.join(ok, "fetch_id", "left")
    return out.select(*FETCH, "attempts",
                      F.when(F.col("ok"), "ok").otherwise("failed").alias("outcome"),
                      F.col("last_status").cast("int"), "error_pages")


def _before_the_end(rows: DataFrame, success: DataFrame) -> DataFrame:
    return (rows.join(success.select("fetch_id", "attempt", "end_offset"), ["fetch_id", "attempt"])
            .where(F.col("page_offset") < F.col("end_offset")))


def fetched_records(log: DataFrame, success: DataFrame) -> DataFrame:
    """Per fetch whose successful attempt brought records: their number, and whether one is invalid."""
    return _before_the_end(log, success).groupBy("fetch_id").agg(
        F.sum("records").alias("records"), F.max("invalid").alias("invalid"))


def successful_records(exploded: DataFrame, success: DataFrame) -> DataFrame:
    """Records of the successful attempt of each fetch, from pages before the empty one."""
    return _before_the_end(exploded.where(F.col("record").isNotNull()), sent_if_short(success))
