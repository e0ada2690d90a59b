"""Declared schemas of the warehouse tables and of the API payloads.

Every read uses an explicit schema; nothing is inferred.
"""

from pyspark.sql.types import (DateType, DoubleType, IntegerType, StringType,
                               StructField, StructType, TimestampType)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


DRIVERS = _schema(("driver_id", StringType()), ("code", StringType()),
                  ("given_name", StringType()), ("family_name", StringType()),
                  ("nationality", StringType()), ("dob", DateType()))

CONSTRUCTORS = _schema(("constructor_id", StringType()), ("name", StringType()),
                       ("nationality", StringType()), ("url", StringType()))

RACES = _schema(("race_id", StringType()), ("series_id", StringType()),
                ("season", IntegerType()), ("round", IntegerType()),
                ("race_name", StringType()), ("race_date", DateType()),
                ("race_time", StringType()), ("circuit_id", StringType()),
                ("circuit_name", StringType()), ("locality", StringType()),
                ("country", StringType()))

RACE_RESULTS = _schema(("race_id", StringType()), ("series_id", StringType()),
                       ("season", IntegerType()), ("round", IntegerType()),
                       ("driver_id", StringType()), ("constructor_id", StringType()),
                       ("position", IntegerType()), ("points", DoubleType()),
                       ("status", StringType()))

API_PAGES = _schema(("run_id", StringType()), ("request_url", StringType()),
                    ("endpoint", StringType()), ("series_id", StringType()),
                    ("season", IntegerType()), ("attempt", IntegerType()),
                    ("page_offset", IntegerType()), ("page_limit", IntegerType()),
                    ("fetched_at", TimestampType()), ("http_status", IntegerType()),
                    ("body", StringType()))

TABLES = {
    "drivers": DRIVERS,
    "constructors": CONSTRUCTORS,
    "races": RACES,
    "race_results": RACE_RESULTS,
    "api_pages": API_PAGES,
}

# Primary keys of the warehouse tables; loads never insert a second row per key.
KEYS = {
    "drivers": ["driver_id"],
    "constructors": ["constructor_id"],
    "races": ["race_id"],
    "race_results": ["race_id", "driver_id"],
}

# Payload schemas: every leaf is read as text and cast after validation.
# Each maps an endpoint to the JSON path of its record array and the record type.
RESULT_RECORD = ("struct<number: string, position: string, positionText: string, "
                 "points: string, grid: string, laps: string, status: string, Time: struct<millis: string>, "
                 "Driver: struct<driverId: string, givenName: string, familyName: string>, "
                 "Constructor: struct<constructorId: string, name: string>>")
RESULTS_RACE = (f"struct<season: string, round: string, raceName: string, date: string, "
                f"Results: array<{RESULT_RECORD}>>")
RACE_RECORD = ("struct<season: string, round: string, raceName: string, date: string, "
               "time: string, Circuit: struct<circuitId: string, circuitName: string, "
               "Location: struct<locality: string, country: string>>>")
DRIVER_RECORD = ("struct<driverId: string, url: string, code: string, givenName: string, "
                 "familyName: string, nationality: string, dateOfBirth: string>")
CONSTRUCTOR_RECORD = "struct<constructorId: string, name: string, nationality: string, url: string>"

ENDPOINT_PAYLOADS = {
    "results": ("RaceTable", "Races", RESULTS_RACE),
    "races": ("RaceTable", "Races", RACE_RECORD),
    "drivers": ("DriverTable", "Drivers", DRIVER_RECORD),
    "constructors": ("ConstructorTable", "Constructors", CONSTRUCTOR_RECORD),
}


def envelope_schema(endpoint: str) -> str:
    """DDL of a page body for one endpoint: MRData.<table>.<array> of records."""
    table, array, record = ENDPOINT_PAYLOADS[endpoint]
    return (f"MRData struct<limit: string, offset: string, total: string, "
            f"{table}: struct<{array}: array<{record}>>>")
