"""Sums of doubles that don't depend on the order of the rows.

Adding doubles rounds, so the same table summed over other partitions can give another last bit,
and a mean of equal values can miss the value itself. Here every double is cut, without rounding,
into whole numbers: its integer part and the following 120 binary places in steps of 30. Whole
numbers add up exactly in any order, and a single rounding follows at the end. Only bits below
2^-120 are dropped, always the same ones. Values must stay below 2^63, over at most 2^33 rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

STEP = 30
PARTS = 5


def _parts(value: Column) -> list[Column]:
    rest, parts = value.cast("double"), []
    for _ in range(PARTS):
        whole = rest.cast("long")
        parts.append(whole)
        rest = (rest - whole.cast("double")) * F.lit(float(1 << STEP))
    return parts


def exact_sum(value: Column, name: str) -> list[Column]:
    """Aggregates ``name_0``... that together hold the exact sum; read them with `fraction` or `total`."""
    first, *others = _parts(value)
    return [F.sum(first.cast("decimal(19,0)")).alias(f"{name}_0")] + [
        F.sum(part).alias(f"{name}_{i}") for i, part in enumerate(others, 1)]


def sum_columns(name: str) -> list[str]:
    """Names of the aggregates that `exact_sum` adds."""
    return [f"{name}_{i}" for i in range(PARTS)]


def fraction(row: Mapping[str, int], name: str) -> Fraction:
    """The exact sum in a collected row; 0 where nothing was summed."""
    return sum((Fraction(int(row[c] or 0), 1 << (STEP * i)) for i, c in enumerate(sum_columns(name))), Fraction(0))


def total(name: str) -> Column:
    """The sum as a double column, the same for any order of the rows."""
    value = F.lit(0.0)
    for c in reversed(sum_columns(name)):
        value = value / F.lit(float(1 << STEP)) + F.col(c).cast("double")
    return value


def mean_of(name: str, count: str, lowest: str, highest: str) -> Column:
    """Mean as a double column; for equal values exactly that value."""
    return F.when(F.col(lowest) == F.col(highest), F.col(lowest)).otherwise(total(name) / F.col(count))


def spread_columns(features: Sequence[str] | Mapping[str, Column]) -> list[Column]:
    """Aggregates for the mean of each feature: its exact sum, smallest and largest value.

    ``features`` are columns, or names with the expressions that they stand for.
    """
    out = []
    for f in features:
        value = (features[f] if isinstance(features, Mapping) else F.col(f)).cast("double")
        out += [*exact_sum(value, f"_s_{f}"), F.min(value).alias(f"_lo_{f}"), F.max(value).alias(f"_hi_{f}")]
    return out
