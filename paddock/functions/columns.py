"""Column expressions shared by the marts.

Exactness rules used throughout:

* points carry at most two decimals, so they are summed as ``decimal(18,2)``
  and converted to double only on output; a sum never depends on the order in
  which partitions are combined, so ties in standings are real ties;
* ratios are divided as decimals with 18 fractional digits and rounded half
  away from zero, then converted to double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

POINTS_TYPE = "decimal(18,2)"
RATIO_OPERAND_TYPE = "decimal(20,2)"

# Era labels by year: below 1970, below 1990, below 2010, and the rest.
ERA_BOUNDS = [(1970, "Classic Era"), (1990, "Turbo Era"), (2010, "Modern Era")]
ERA_LATEST = "Hybrid Era"

FINISHED = "Finished"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_name(first: str | Column = "given_name", last: str | Column = "family_name") -> Column:
    """Given and family name joined by one space; NULL when either is NULL."""
    return F.concat(col(first), F.lit(" "), col(last))


def exact_points(points: str | Column = "points") -> Column:
    return col(points).cast(POINTS_TYPE)


def points_sum(points: str | Column = "points") -> Column:
    """Exact sum of points (decimal); convert with ``as_double`` for output."""
    return F.sum(exact_points(points))


def as_double(c: str | Column) -> Column:
    return col(c).cast("double")


def exact_ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as a decimal with 18 fractional digits; NULL when den is 0."""
    return F.try_divide(col(num).cast(RATIO_OPERAND_TYPE), col(den).cast(RATIO_OPERAND_TYPE))


def rounded(c: str | Column, places: int) -> Column:
    """Round half away from zero and return a double."""
    return F.round(col(c), places).cast("double")


def ratio(num: str | Column, den: str | Column, places: int) -> Column:
    """Exact num / den rounded half away from zero to ``places``, as double."""
    return rounded(exact_ratio(num, den), places)


def bucket(year: str | Column, width: int) -> Column:
    """Year rounded down to a multiple of ``width`` (decade for 10)."""
    y = col(year)
    return (y - F.pmod(y, F.lit(width))).cast("int")


def decade(season: str | Column = "season") -> Column:
    return bucket(season, 10)


def era(year: str | Column) -> Column:
    y = col(year)
    expr = None
    for bound, label in ERA_BOUNDS:
        expr = F.when(y < bound, label) if expr is None else expr.when(y < bound, label)
    return expr.otherwise(ERA_LATEST)


def is_win(position: str | Column = "position") -> Column:
    return col(position) == 1


def is_podium(position: str | Column = "position") -> Column:
    return col(position).between(1, 3)


def is_dnf(status: str | Column = "status") -> Column:
    """A start that did not end as exactly 'Finished'; NULL status is unknown, not a DNF."""
    s = col(status)
    return s.isNotNull() & (s != F.lit(FINISHED))


def count_true(cond: Column) -> Column:
    """Number of rows where ``cond`` holds, as bigint."""
    return F.count_if(cond).cast("bigint")


def race_key(series: str | Column, season: str | Column, round_: str | Column) -> Column:
    """``<series>_<season>_<round>``, no padding."""
    return F.concat(col(series), F.lit("_"), col(season).cast("string"), F.lit("_"),
                    col(round_).cast("string"))
