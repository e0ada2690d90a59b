"""A plain-Python statement of the page-loading rules, used only to test the Spark loads.

It walks the landed rows one by one with ``json``; it is slow and simple on
purpose, and shares no code with the package.
"""

from __future__ import annotations

import datetime
import json
import math
import re

import pandas as pd

PATHS = {"results": ("RaceTable", "Races"), "races": ("RaceTable", "Races"),
         "drivers": ("DriverTable", "Drivers"), "constructors": ("ConstructorTable", "Constructors")}
INT_RE = re.compile(r"^\s*[+-]?\d+\s*$")


def _none(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _records_of(body, endpoint):
    try:
        doc = json.loads(body)
    except (TypeError, ValueError):
        return None
    try:
        t, a = PATHS[endpoint]
        arr = doc["MRData"][t][a]
    except (KeyError, TypeError):
        return None
    return arr if isinstance(arr, list) else None


def _int(s):
    if s is None or not INT_RE.match(s):
        return None
    v = int(s)
    return v if -2**31 <= v < 2**31 else None


def _float(s):
    if s is None:
        return None
    try:
        return float(s)
    except ValueError:
        return None


def _date(s):
    if s is None:
        return None, True
    m = re.match(r"^(\d{4})-(\d{1,2})-(\d{1,2})$", s)
    if not m:
        return None, False
    try:
        return datetime.date(int(m[1]), int(m[2]), int(m[3])), True
    except ValueError:
        return None, False


def _pages(pages: pd.DataFrame, endpoint: str) -> pd.DataFrame:
    p = pages[pages.endpoint == endpoint].copy()
    p = p.drop_duplicates(subset=["run_id", "request_url", "attempt"])
    return p


def _fetch_key(row):
    return (row.run_id, row.endpoint, _none(row.series_id),
            None if _none(row.season) is None else int(row.season))


def fetches(pages: pd.DataFrame, endpoint: str):
    """{fetch: {attempt: [page rows]}}"""
    out = {}
    for row in _pages(pages, endpoint).itertuples(index=False):
        out.setdefault(_fetch_key(row), {}).setdefault(int(row.attempt), []).append(row)
    return out


def successful_attempt(attempts, endpoint):
    for a in sorted(attempts):
        rows = attempts[a]
        if any(int(r.http_status) != 200 for r in rows):
            continue
        empties = [int(r.page_offset) for r in rows
                   if (recs := _records_of(r.body, endpoint)) is not None and len(recs) == 0]
        if empties:
            return a, min(empties)
    return None


def records(attempt_rows, end, endpoint):
    """Records in arrival order as (offset, race_index, result_index, race, record); None if a
    page is unreadable."""
    out = []
    for r in sorted(attempt_rows, key=lambda r: int(r.page_offset)):
        off = int(r.page_offset)
        if off >= end:
            continue
        recs = _records_of(r.body, endpoint)
        if recs is None:
            return None
        for i, rec in enumerate(recs):
            if endpoint == "results":
                for j, res in enumerate((rec or {}).get("Results") or []):
                    out.append((off, i, j, rec, res))
            else:
                out.append((off, i, 0, None, rec))
    return out


def typed(endpoint, fetch, race, rec):
    """(row dict, reason)"""
    run_id, _, series, season = fetch
    g = lambda d, *ks: _walk(d, ks)
    if endpoint == "results":
        rnd, drv, con = g(race, "round"), g(rec, "Driver", "driverId"), g(rec, "Constructor", "constructorId")
        pos, pts = g(rec, "position"), g(rec, "points")
        if None in (rnd, drv, con, pos, pts):
            return None, "missing_field"
        if _int(pos) is None or _int(rnd) is None or _float(pts) is None:
            return None, "bad_number"
        return dict(race_id=f"{series}_{season}_{rnd}", series_id=series, season=season,
                    round=_int(rnd), driver_id=drv, constructor_id=con, position=_int(pos),
                    points=_float(pts), status=g(rec, "status")), None
    if endpoint == "races":
        s, rnd = g(rec, "season"), g(rec, "round")
        cid, cname = g(rec, "Circuit", "circuitId"), g(rec, "Circuit", "circuitName")
        if None in (s, rnd, cid, cname):
            return None, "missing_field"
        if _int(s) is None or _int(rnd) is None:
            return None, "bad_number"
        d, ok = _date(g(rec, "date"))
        if not ok:
            return None, "bad_date"
        t = g(rec, "time")
        return dict(race_id=f"{series}_{s}_{rnd}", series_id=series, season=_int(s), round=_int(rnd),
                    race_name=g(rec, "raceName"), race_date=d, race_time=None if t is None else t[:8],
                    circuit_id=cid, circuit_name=cname, locality=g(rec, "Circuit", "Location", "locality"),
                    country=g(rec, "Circuit", "Location", "country")), None
    if endpoint == "drivers":
        did = g(rec, "driverId")
        if did is None:
            return None, "missing_field"
        d, ok = _date(g(rec, "dateOfBirth"))
        if not ok:
            return None, "bad_date"
        return dict(driver_id=did, code=g(rec, "code"), given_name=g(rec, "givenName"),
                    family_name=g(rec, "familyName"), nationality=g(rec, "nationality"), dob=d), None
    cid = g(rec, "constructorId")
    if cid is None:
        return None, "missing_field"
    return dict(constructor_id=cid, name=g(rec, "name"), nationality=g(rec, "nationality"),
                url=g(rec, "url")), None


def _walk(d, ks):
    for k in ks:
        if not isinstance(d, dict):
            return None
        d = d.get(k)
    return d if d is None or isinstance(d, str) else json.dumps(d)


KEYS = {"results": ("race_id", "driver_id"), "races": ("race_id",), "drivers": ("driver_id",),
        "constructors": ("constructor_id",)}


def load(pages: pd.DataFrame, stored: pd.DataFrame, endpoint: str):
    """(rows to insert, per-fetch metrics {fetch: (outcome, processed, inserted)})"""
    keys = KEYS[endpoint]
    seen = {tuple(_none(v) for v in k) for k in stored[list(keys)].itertuples(index=False)}
    fs = fetches(pages, endpoint)
    order = sorted(fs, key=lambda f: (f[0], f[2] or "", f[3] if f[3] is not None else -1))
    inserted, metrics = [], {}
    for f in order:
        s = successful_attempt(fs[f], endpoint)
        if s is None:
            metrics[f] = ("failed", 0, 0)
            continue
        recs = records(fs[f][s[0]], s[1], endpoint)
        if recs is None:
            metrics[f] = ("invalid", 0, 0)
            continue
        typed_rows = [typed(endpoint, f, race, rec) for (_, _, _, race, rec) in recs]
        if any(reason for _, reason in typed_rows):
            metrics[f] = ("invalid", 0, 0)
            continue
        n = 0
        for row, _ in typed_rows:
            k = tuple(row[c] for c in keys)
            if k in seen:
                continue
            seen.add(k)
            inserted.append(row)
            n += 1
        metrics[f] = ("loaded", len(typed_rows), n)
    return inserted, metrics
