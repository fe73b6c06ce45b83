"""Z-score standardization with the population standard deviation.

The moments are one aggregation (a single small row reaches the driver), and the
scaling is a projection with literal constants, so it fuses into the scan's
generated code. ``fit`` and ``transform`` are split so a fitted scaling can be
stored and applied to new rows later.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.exact_sums import exact_sum, fraction, mean_of, spread_columns, total
from tessera.functions.joins import join_on


@dataclass(frozen=True)
class Moments:
    """Per-feature mean and population standard deviation, in feature order."""

    features: tuple[str, ...]
    means: tuple[float, ...]
    stds: tuple[float, ...]

    def scaled(self, feature: str, value: Column) -> Column:
        i = self.features.index(feature)
        std = self.stds[i]
        if std is None or std == 0.0:
            return F.lit(0.0)
        return (value.cast("double") - F.lit(self.means[i])) / F.lit(std)


def zero_filled(col: str) -> Column:
    """A feature with nulls and NaNs replaced by 0, as a double."""
    c = F.col(col).cast("double")
    return F.coalesce(F.nanvl(c, F.lit(0.0)), F.lit(0.0))


def first_sums(features: Sequence[str]) -> list[Column]:
    """Aggregates that the means come from; nulls and NaNs count as 0."""
    filled = spread_columns({f: zero_filled(f) for f in features})
    return [F.count(F.lit(1)).alias("_n"), *filled]


def fit_moments(df: DataFrame, features: Sequence[str], sums: Mapping | None = None) -> Moments:
    """Mean and population standard deviation of each feature over all rows.

    Two passes: the mean, then the mean squared deviation from it. Both sums are exact,
    so the moments are the same for any order and partitioning of the rows. Features
    hold no nulls here. ``sums`` are the `first_sums` of the rows, where they are known already.
    """
    row = sums or df.agg(*first_sums(features)).first()
    n = max(row["_n"], 1)
    means = tuple(float(fraction(row, f"_s_{f}") / n) for f in features)
    constant = [row[f"_lo_{f}"] == row[f"_hi_{f}"] for f in features]
    # Deviations are measured in a power of two above the feature's span: exact, and never too large to square.
    units = [1.0 if same else 2.0 ** math.frexp(row[f"_hi_{f}"] - row[f"_lo_{f}"])[1] for f, same in zip(features, constant)]
    dev = [(F.col(f).cast("double") - F.lit(m)) / F.lit(u) for f, m, u in zip(features, means, units)]
    row = df.agg(*[c for f, d in zip(features, dev) for c in exact_sum(d * d, f"_v_{f}")]).first()
    stds = tuple(0.0 if same else u * math.sqrt(fraction(row, f"_v_{f}") / n) for f, u, same in zip(features, units, constant))
    return Moments(tuple(features), means, stds)


def transform(df: DataFrame, keys: Sequence[str], moments: Moments, prefix: str = "z_") -> DataFrame:
    """Project ``keys`` and one ``prefix + feature`` column per feature."""
    cols = [F.col(k) for k in keys]
    cols += [moments.scaled(f, F.col(f)).alias(prefix + f) for f in moments.features]
    return df.select(*cols)


def incomplete(features: Sequence[str]) -> Column:
    """Whether any feature of a row is null or NaN."""
    bad = None
    for f in features:
        cond = F.col(f).isNull() | F.isnan(F.col(f).cast("double"))
        bad = cond if bad is None else bad | cond
    return bad


def require_no_nulls(df: DataFrame, key: str, features: Sequence[str]) -> None:
    """Fail, naming one offending entity, if any feature is null or NaN."""
    row = df.where(incomplete(features)).select(key).first()
    if row is not None:
        raise ValueError(f"null or NaN feature for {key} = {row[0]!r}; standardization needs complete rows")


def standardize(
    df: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    fill_zero: bool = False,
    prefix: str = "z_",
    group_cols: Sequence[str] = (),
    sums: Mapping | None = None,
) -> tuple[DataFrame, Moments | None]:
    """z = (x - mean) / sigma per feature, with sigma the population standard deviation.

    A constant feature scales to 0. With ``fill_zero`` nulls become 0 before the
    moments are taken; otherwise a null feature fails the job, naming the entity.
    With ``group_cols`` each group is scaled on its own moments (computed in one
    grouped aggregation and joined back by group), and no moments are returned. ``sums``
    are the table's `first_sums` and `incomplete` rows, if they were taken while it was stored.
    """
    base = df
    if fill_zero:
        base = df.select(*keys, *[c for c in group_cols if c not in keys], *[zero_filled(f).alias(f) for f in features])
    elif sums is None or sums["_incomplete"]:
        require_no_nulls(df, keys[0], features)
    if not group_cols:
        moments = fit_moments(base, features, sums)
        return transform(base, keys, moments, prefix), moments
    g = list(group_cols)
    sums = base.groupBy(*g).agg(F.count(F.lit(1)).alias("_n"), *spread_columns(features))
    means = sums.select(*g, "_n", *[mean_of(f"_s_{f}", "_n", f"_lo_{f}", f"_hi_{f}").alias(f"_m_{f}") for f in features],
                        *[F.when(F.col(f"_lo_{f}") < F.col(f"_hi_{f}"), F.pow(F.lit(2.0), F.ceil(F.log2(F.col(f"_hi_{f}") - F.col(f"_lo_{f}")))))
                          .alias(f"_u_{f}") for f in features])
    away = {f: (F.col(f).cast("double") - F.col(f"_m_{f}")) / F.coalesce(f"_u_{f}", F.lit(1.0)) for f in features}
    squares = join_on(base, means, g).groupBy(*g).agg(*[c for f, d in away.items() for c in exact_sum(d * d, f"_v_{f}")])
    stats = join_on(means, squares, g).select(
        *g, *[F.col(f"_m_{f}") for f in features],
        *[F.coalesce(F.col(f"_u_{f}") * F.sqrt(total(f"_v_{f}") / F.col("_n")), F.lit(0.0)).alias(f"_s_{f}") for f in features])
    joined = join_on(base, stats, list(group_cols))
    out = [F.col(k) for k in keys] + [F.col(g) for g in group_cols if g not in keys]
    for f in features:
        s = F.col(f"_s_{f}")
        out.append(
            F.when(s > 0, (F.col(f).cast("double") - F.col(f"_m_{f}")) / s).otherwise(F.lit(0.0)).alias(prefix + f)
        )
    return joined.select(*out), None
