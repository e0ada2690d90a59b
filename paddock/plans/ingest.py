"""Loading landed API pages into the warehouse tables.

For every endpoint the load follows the same rules:

* identical landed page rows count once;
* a fetch uses its successful attempt only (see ``paddock.sources.pages``);
  a fetch without one *fails* and loads nothing;
* every record is validated (required fields present, numbers and dates
  parse); a fetch with any invalid record is *invalid*, loads nothing, and its
  bad records are quarantined with a reason;
* runs apply in ``run_id`` order and records in arrival order; the first
  arrival per key wins and keys already stored are skipped, so stored rows
  never change and a rerun inserts nothing new.

``load`` returns the rows to append plus per-fetch metrics; ``commit`` appends
them, one series season per file for results.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock import schemas
from paddock.operators.keyed_append import insert_if_absent, only_touched
from paddock.session import checkpoint
from paddock.sources import pages as pg
from paddock.sources.sinks import append_by_partition

MISSING = "missing_field"
BAD_NUMBER = "bad_number"
BAD_DATE = "bad_date"

# Load order of the endpoints and the table each one fills.
ENDPOINT_TABLE = {"drivers": "drivers", "constructors": "constructors", "races": "races",
                  "results": "race_results"}
TABLE_PARTITIONS = {"race_results": ["series_id", "season"], "races": ["series_id", "season"]}


def _int_ok(c: Column) -> Column:
    return c.try_cast("int").isNotNull()


def _decimal_ok(c: Column) -> Column:
    """A plain decimal number; a cast alone would also take ``NaN``, ``Infinity`` and ``12d``."""
    return c.rlike(r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$")


def _date_ok(c: Column) -> Column:
    return c.isNull() | F.try_to_date(c, "yyyy-M-d").isNotNull()


def _reason(missing: Column, bad_number: Column | None = None,
            bad_date: Column | None = None) -> Column:
    r = F.when(missing, F.lit(MISSING))
    if bad_number is not None:
        r = r.when(bad_number, F.lit(BAD_NUMBER))
    if bad_date is not None:
        r = r.when(bad_date, F.lit(BAD_DATE))
    return r


def result_reason() -> Column:
    """Why a result record is invalid; NULL if it is valid."""
    rnd, rec = F.col("race.round"), F.col("record")
    pos, pts = rec["position"], rec["points"]
    missing = (rnd.isNull() | rec["Driver"]["driverId"].isNull() | rec["Constructor"]["constructorId"].isNull()
               | pos.isNull() | pts.isNull())
    return _reason(missing, ~_int_ok(pos) | ~_int_ok(rnd) | ~_decimal_ok(pts))


def race_reason() -> Column:
    rec = F.col("record")
    season, rnd, circuit = rec["season"], rec["round"], rec["Circuit"]
    missing = season.isNull() | rnd.isNull() | circuit["circuitId"].isNull() | circuit["circuitName"].isNull()
    return _reason(missing, ~_int_ok(season) | ~_int_ok(rnd), ~_date_ok(rec["date"]))


def driver_reason() -> Column:
    rec = F.col("record")
    return _reason(rec["driverId"].isNull(), None, ~_date_ok(rec["dateOfBirth"]))


def constructor_reason() -> Column:
    return _reason(F.col("record")["constructorId"].isNull())


def typed_results(recs: DataFrame, *details: Column) -> DataFrame:
    """Result records as race_results rows, with a validation ``reason`` and any further ``details``."""
    rnd = F.col("race.round")
    rec = F.col("record")
    driver, constructor = rec["Driver"]["driverId"], rec["Constructor"]["constructorId"]
    pos, pts = rec["position"], rec["points"]
    return recs.select(
        *pg.FETCH, "fetch_id", "page_offset", *pg.RECORD_POS,
        F.concat(F.col("series_id"), F.lit("_"), F.col("season").cast("string"), F.lit("_"), rnd)
        .alias("race_id"),
        rnd.try_cast("int").alias("round"), driver.alias("driver_id"),
        constructor.alias("constructor_id"), pos.try_cast("int").alias("position"),
        pts.try_cast("double").alias("points"), rec["status"].alias("status"),
        result_reason().alias("reason"), *details)


def typed_races(recs: DataFrame) -> DataFrame:
    rec = F.col("record")
    season, rnd = rec["season"], rec["round"]
    circuit = rec["Circuit"]
    return recs.select(
        F.col("run_id"), F.col("endpoint"), F.col("series_id"),
        F.col("season").alias("fetch_season"), "fetch_id", "page_offset", *pg.RECORD_POS,
        F.concat(F.col("series_id"), F.lit("_"), season, F.lit("_"), rnd).alias("race_id"),
        season.try_cast("int").alias("season"), rnd.try_cast("int").alias("round"),
        rec["raceName"].alias("race_name"),
        F.try_to_date(rec["date"], "yyyy-M-d").alias("race_date"),
        F.substring(rec["time"], 1, 8).alias("race_time"),
        circuit["circuitId"].alias("circuit_id"), circuit["circuitName"].alias("circuit_name"),
        circuit["Location"]["locality"].alias("locality"),
        circuit["Location"]["country"].alias("country"),
        race_reason().alias("reason"))


def typed_drivers(recs: DataFrame) -> DataFrame:
    rec = F.col("record")
    return recs.select(
        *pg.FETCH, "fetch_id", "page_offset", *pg.RECORD_POS,
        rec["driverId"].alias("driver_id"), rec["code"].alias("code"),
        rec["givenName"].alias("given_name"), rec["familyName"].alias("family_name"),
        rec["nationality"].alias("nationality"),
        F.try_to_date(rec["dateOfBirth"], "yyyy-M-d").alias("dob"),
        driver_reason().alias("reason"))


def typed_constructors(recs: DataFrame) -> DataFrame:
    rec = F.col("record")
    return recs.select(
        *pg.FETCH, "fetch_id", "page_offset", *pg.RECORD_POS,
        rec["constructorId"].alias("constructor_id"), rec["name"].alias("name"),
        rec["nationality"].alias("nationality"), rec["url"].alias("url"),
        constructor_reason().alias("reason"))


TYPED = {"results": typed_results, "races": typed_races, "drivers": typed_drivers,
         "constructors": typed_constructors}
REASONS = {"results": result_reason, "races": race_reason, "drivers": driver_reason,
           "constructors": constructor_reason}


@dataclass
class Load:
    """Outcome of loading one endpoint's pages into its table (lazy but for the log of pages)."""

    endpoint: str
    table: str
    new_rows: DataFrame      # rows to append, in the table's columns
    fetches: DataFrame       # per fetch: outcome, processed, inserted
    outcomes: DataFrame      # the same without inserted, which needs no look at the stored table
    quarantine: DataFrame    # invalid records of successful fetches, with reason
    valid: DataFrame         # valid records of loaded fetches, typed, with arrival columns


def _order(endpoint: str) -> Column:
    season = "fetch_season" if endpoint == "races" else "season"
    return F.struct("run_id", "series_id", season, "page_offset", "race_index", "result_index")


@dataclass
class Validated:
    """Records of successful attempts, typed and validated, per endpoint."""

    log: DataFrame
    success: DataFrame
    fetched: DataFrame       # per fetch with records: their number, and whether one is invalid
    bad_fetches: DataFrame   # fetch_id of invalid fetches
    invalid: DataFrame       # invalid records of successful attempts, typed, with ``reason``
    valid: DataFrame         # records of valid fetches, typed


def validate(pages: DataFrame, endpoint: str, require_complete: bool = False) -> Validated:
    """Parse, pick successful attempts, type and validate one endpoint's records.

    What decides on a fetch is one row per page, which is computed first and kept.
    Records then stay in place until they are written or compared.

    ``require_complete`` also requires every page before the empty one to have
    landed, for pages that arrive over time.
    """
    exploded = pg.explode_pages(pages, endpoint)
    log = checkpoint(pg.page_log(exploded, REASONS[endpoint]()))
    success = pg.successful_attempts(log)
    if require_complete:
        success = pg.complete_attempts(log, success)
    fetched = pg.fetched_records(log, success)
    some_invalid = fetched.where("invalid").select("fetch_id")
    bad_fetches = some_invalid.unionByName(success.where(~F.col("all_readable")).select("fetch_id")).distinct()

    def typed(records: DataFrame, fetches: DataFrame) -> DataFrame:
        return TYPED[endpoint](pg.successful_records(records, fetches))
    invalid = typed(exploded.where(REASONS[endpoint]().isNotNull()), success.join(some_invalid, "fetch_id", "left_semi"))
    return Validated(log, success, fetched, bad_fetches, invalid,
                     typed(exploded, success.join(bad_fetches, "fetch_id", "left_anti")))


def candidates(v: Validated, endpoint: str) -> DataFrame:
    """Valid records in the target table's columns, with ``fetch_id`` and ``_order``."""
    columns = schemas.TABLES[ENDPOINT_TABLE[endpoint]].fieldNames()
    return v.valid.select(*columns, "fetch_id", _order(endpoint).alias("_order"))


def load(pages: DataFrame, stored: DataFrame, endpoint: str) -> Load:
    """Validate and de-duplicate one endpoint's landed records against ``stored``."""
    table = ENDPOINT_TABLE[endpoint]
    v = validate(pages, endpoint)
    columns = schemas.TABLES[table].fieldNames()
    keys = schemas.KEYS[table]
    if endpoint == "results":
        # A result's key names its season, so only the fetched seasons can hold it already.
        stored = only_touched(stored, pages.where(F.col("endpoint") == endpoint), "season")
    new = insert_if_absent(candidates(v, endpoint), stored, keys, F.col("_order"))

    all_fetches = v.log.select(*pg.FETCH, "fetch_id").dropDuplicates(["fetch_id"])
    processed = (v.fetched.join(v.bad_fetches, "fetch_id", "left_anti")
                 .select("fetch_id", F.col("records").alias("processed")))
    inserted = new.groupBy("fetch_id").agg(F.count("*").cast("bigint").alias("inserted"))
    outcome = (F.when(F.col("ok").isNull(), "failed")
               .when(F.col("bad").isNotNull(), "invalid").otherwise("loaded"))
    outcomes = (all_fetches
                .join(v.success.select("fetch_id", F.lit(True).alias("ok")), "fetch_id", "left")
                .join(v.bad_fetches.select("fetch_id", F.lit(True).alias("bad")), "fetch_id", "left")
                .join(processed, "fetch_id", "left")
                .select(*pg.FETCH, "fetch_id", outcome.alias("outcome"),
                        F.coalesce("processed", F.lit(0)).cast("bigint").alias("processed")))
    fetches = outcomes.join(inserted, "fetch_id", "left").drop("fetch_id").withColumn(
        "inserted", F.coalesce("inserted", F.lit(0)).cast("bigint"))
    season_col = "fetch_season" if endpoint == "races" else "season"
    id_col = {"results": "driver_id", "races": "race_id", "drivers": "driver_id",
              "constructors": "constructor_id"}[endpoint]
    quarantine = v.invalid.select(
        "run_id", "series_id", F.col(season_col).alias("season"), "page_offset", *pg.RECORD_POS,
        F.col(id_col).alias("record_id"), "reason")
    return Load(endpoint, table, new.select(*columns), fetches, outcomes, quarantine, v.valid)


def load_all(pages: DataFrame, stored: dict[str, DataFrame]) -> dict[str, Load]:
    """Loads of the four endpoints in order: drivers, constructors, races, results."""
    return {ep: load(pages, stored[ENDPOINT_TABLE[ep]], ep) for ep in ENDPOINT_TABLE}


def commit(new_rows: DataFrame, path: str, table: str) -> int:
    """Append a load's new rows and return their number.

    Results and races commit one series season at a time.
    """
    parts = TABLE_PARTITIONS.get(table)
    # Kept first: a count observed during the write is missing where Spark finds that there are no rows.
    new_rows = checkpoint(new_rows)
    if parts:
        append_by_partition(new_rows, path, parts)
    else:
        new_rows.write.mode("append").parquet(path)
    return new_rows.count()


def read_appended(spark, path: str, table: str) -> DataFrame:
    """Rows appended under ``path`` with the table's declared schema and column order."""
    schema = schemas.TABLES[table]
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def envelope_extract(pages: DataFrame) -> DataFrame:
    """Every result record of every 200 results page (any attempt or run), as raw text."""
    ex = pg.explode_pages(pages, "results").where(
        (F.col("http_status") == 200) & F.col("record").isNotNull())
    rec = F.col("record")
    return ex.select(
        "run_id", "series_id", "season", "attempt", "page_offset",
        F.col("race_index").cast("int"), F.col("result_index").cast("int"),
        F.col("race.round").alias("round"), rec["Driver"]["driverId"].alias("driver_id"),
        rec["Constructor"]["constructorId"].alias("constructor_id"),
        rec["position"].alias("position"), rec["points"].alias("points"),
        rec["status"].alias("status"))


def season_fetch_outcomes(pages: DataFrame) -> DataFrame:
    """Attempts, outcome, last status and error pages of every landed fetch."""
    parts = [pg.fetch_outcomes(pg.page_log(pg.explode_pages(pages, ep))) for ep in ENDPOINT_TABLE]
    return reduce(DataFrame.unionByName, parts)


def quarantined_records(results_load: Load) -> DataFrame:
    """Invalid records of successful results fetches, with the reason."""
    q = results_load.quarantine
    return q.select("run_id", "series_id", "season", "page_offset",
                    F.col("race_index").cast("int"), F.col("result_index").cast("int"),
                    F.col("record_id").alias("driver_id"), "reason")


def ignored_corrections(results_load: Load, stored_results: DataFrame) -> DataFrame:
    """Fetched results that differ from the stored row with the same key.

    Within a run the first arrival per key is the fetched value; keys absent
    from the stored table give no row.
    """
    valid = results_load.valid
    per_run = valid.groupBy("run_id", "race_id", "driver_id").agg(
        F.min_by(F.struct("points", "position", "constructor_id"), _order("results")).alias("f"))
    stored = stored_results.select(
        "race_id", "driver_id", F.col("points").alias("stored_points"),
        F.col("position").alias("stored_position"),
        F.col("constructor_id").alias("stored_constructor_id"))
    joined = per_run.join(stored, ["race_id", "driver_id"])
    differs = (~F.col("f.points").eqNullSafe(F.col("stored_points"))
               | ~F.col("f.position").eqNullSafe(F.col("stored_position"))
               | ~F.col("f.constructor_id").eqNullSafe(F.col("stored_constructor_id")))
    return joined.where(differs).select(
        "run_id", "race_id", "driver_id", "stored_points",
        F.col("f.points").alias("fetched_points"), "stored_position",
        F.col("f.position").alias("fetched_position"))
