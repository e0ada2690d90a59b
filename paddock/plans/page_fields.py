"""Which JSON fields the landed pages hold, and how that changes from one fetch run to the next."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KINDS = {dict: "object", list: "array", str: "string", int: "number", float: "number", bool: "boolean", type(None): "null"}
FIELDS = "array<struct<path: string, kind: string, n: bigint>>"
_FIELDS = pa.list_(pa.struct([("path", pa.string()), ("kind", pa.string()), ("n", pa.int64())]))


def _refuse(constant: str):
    raise ValueError(f"{constant} is not JSON")


def field_counts(body: str) -> list[tuple[str, str, int]] | None:
    """How often each path occurs with each kind of value below the top of a body; None if it isn't valid JSON."""
    try:
        waiting = [("", json.loads(body, parse_constant=_refuse))]
    except (ValueError, RecursionError):
        return None
    found: Counter = Counter()
    while waiting:
        path, value = waiting.pop()
        if isinstance(value, dict):
            below = [(f"{path}.{name}" if path else name, v) for name, v in value.items()]
        elif isinstance(value, list):
            below = [(f"{path}[]", v) for v in value]
        else:
            continue
        found.update((name, KINDS[type(v)]) for name, v in below)
        waiting += below
    return [(*field, n) for field, n in found.items()]


def _profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fields = [field_counts(body.as_py()) for body in batch.column(3)]
        rows = [None if f is None else [dict(zip(("path", "kind", "n"), x)) for x in f] for f in fields]
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(rows, _FIELDS)],
                                         names=["run_id", "endpoint", "page", "fields"])


def page_field_drift(pages: DataFrame) -> DataFrame:
    """Every field of every endpoint per fetch run, and whether it is new, the same or gone since the run before.

    Only pages with status 200 and valid JSON count, identical rows once.  The run
    before is the endpoint's last earlier run with such a page; without
    one, ``change`` is null.  Pages are profiled where they are read, so
    their bodies are never shuffled.
    """
    page = F.sha2(F.to_json(F.struct("*")), 256)
    profiled = (pages.where("http_status = 200 and body is not null").select("run_id", "endpoint", page.alias("page"), "body")
                .mapInArrow(_profile, f"run_id string, endpoint string, page string, fields {FIELDS}")
                .where("fields is not null").dropDuplicates(["run_id", "endpoint", "page"]))
    counted = (profiled.select("run_id", "endpoint", F.explode_outer("fields").alias("f"))
               .groupBy("run_id", "endpoint", "f.path", "f.kind")
               .agg(F.sum("f.n").alias("occurrences"), F.count("*").alias("pages")))
    # A page without fields still makes its run one to compare with.
    order = Window.partitionBy("endpoint").orderBy("run_id")
    runs = counted.select("run_id", "endpoint").distinct().select(
        "run_id", "endpoint", F.lag("run_id").over(order).alias("before"), F.lead("run_id").over(order).alias("next"))
    known = counted.where("path is not null").join(runs, ["run_id", "endpoint"])
    now = known.select("run_id", "endpoint", "path", "kind", "occurrences", "pages", F.lit(False).alias("carried"),
                       F.col("before").isNotNull().alias("compared"))
    carried = known.where("next is not null").select(
        F.col("next").alias("run_id"), "endpoint", "path", "kind", F.lit(0).alias("occurrences"), F.lit(0).alias("pages"),
        F.lit(True).alias("carried"), F.lit(True).alias("compared"))
    change = (F.when(~F.max("compared"), None).when(F.sum("pages") == 0, "gone").when(F.max("carried"), "same").otherwise("new"))
    return (now.unionByName(carried).groupBy("run_id", "endpoint", "path", "kind")
            .agg(F.sum("occurrences").alias("occurrences"), F.sum("pages").alias("pages"), change.alias("change")))
