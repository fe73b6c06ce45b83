"""Column expressions shared by the jobs: distance, rounding, captions, UTC dates.

Everything here is a built-in Spark expression, so it runs inside whole-stage
codegen with no Python per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def euclidean(left: Sequence[Column], right: Sequence[Column]) -> Column:
    """Euclidean distance, summing squared differences in column order.

    Every distance in the library comes from this one expression, so a radius
    taken from one distance compares exactly with the same pair's distance later.
    The sum is unrolled over scalar columns to stay inside generated code.
    """
    total = None
    for a, b in zip(left, right, strict=True):
        diff = a - b
        term = diff * diff
        total = term if total is None else total + term
    return F.sqrt(total)


def round_half_even(col: Column, places: int) -> Column:
    """Scale by 10^places, round half to even to a whole number, scale back.

    This is the arithmetic of rounding a double in pandas: 2.675 -> 2.68 and
    2.665 -> 2.66 at two places, because the scaled double is rounded as stored.
    """
    scale = float(10**places)
    return F.rint(col.cast("double") * F.lit(scale)) / F.lit(scale)


def caption(cluster: Column) -> Column:
    """Display caption of a cluster label: 'Outliers' for -1, else 'Cluster <n>'."""
    return F.when(cluster == -1, F.lit("Outliers")).otherwise(
        F.concat(F.lit("Cluster "), cluster.cast("string"))
    )


def exact_mean(total: Column, count: Column) -> Column:
    """Mean of an exactly summed (decimal or integer) total, as a double; null when count is 0."""
    return F.when(count > 0, total.cast("double") / count.cast("double"))


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    micros = F.unix_micros(ts)
    days = (micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def utc_year(ts: Column) -> Column:
    """Calendar year of a timestamp in UTC."""
    return F.year(utc_date(ts))
