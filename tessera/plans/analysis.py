"""Descriptions of a segmentation: per-cluster profiles, totals, outliers and reports.

All take a labelled feature table (features plus ``cluster``, -1 = noise) and
compute every cluster in one grouped aggregation rather than one pass per
cluster. Per-cluster rankings use the distributed ordering index, never a
window over the whole table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.columns import caption, round_half_even
from tessera.functions.joins import join_on
from tessera.operators.ranking import index_by_order


def cluster_profile(
    labelled: DataFrame, features: Sequence[str], size_name: str, size_of: str | None = None
) -> DataFrame:
    """Per cluster: its size and the mean of each raw feature, rounded half-even to two places.

    ``size_of`` counts the non-null values of that column instead of rows (the
    product profile counts named products). Means skip nulls; a mean over no
    values is null.
    """
    size = F.count(size_of) if size_of else F.count(F.lit(1))
    aggs = [size.alias(size_name)] + [
        round_half_even(F.avg(F.col(f).cast("double")), 2).alias(f) for f in features
    ]
    return labelled.groupBy("cluster").agg(*aggs)


def cluster_stats(labelled: DataFrame, features: Sequence[str], exact_extrema: Sequence[str]) -> DataFrame:
    """Per cluster and feature: mean, min, max and count, named ``<feature>_<stat>``.

    Means are rounded to two places; minima and maxima are rounded too unless the
    feature is listed in ``exact_extrema`` (integer features).
    """
    aggs = []
    for f in features:
        c = F.col(f)
        aggs.append(round_half_even(F.avg(c.cast("double")), 2).alias(f"{f}_mean"))
        if f in exact_extrema:
            aggs.append(F.min(c).alias(f"{f}_min"))
            aggs.append(F.max(c).alias(f"{f}_max"))
        else:
            aggs.append(round_half_even(F.min(c), 2).alias(f"{f}_min"))
            aggs.append(round_half_even(F.max(c), 2).alias(f"{f}_max"))
        aggs.append(F.count(c).alias(f"{f}_count"))
    return labelled.groupBy("cluster").agg(*aggs)


def cluster_summary(labelled: DataFrame) -> DataFrame:
    """One row: entities labelled, clusters found (labels other than -1), outliers."""
    c = F.col("cluster")
    return labelled.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_distinct(F.when(c != -1, c)).alias("clusters"),
        F.count_if(c == -1).alias("outliers"),
    )


def outliers(labelled: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The rows labelled -1, with the requested columns."""
    return labelled.where(F.col("cluster") == -1).select(*columns)


def outlier_causes(entity: str, key: str, features: Sequence[str], values: DataFrame, scaled: DataFrame,
                   labels: DataFrame) -> DataFrame:
    """Per row labelled -1, the feature whose scaled value lies farthest from 0 (the first of equals).

    Returns (entity, entity_key, cause, value, z); ``value`` is the feature unscaled, 0 for a missing one.
    """
    unusual = join_on(scaled, labels.where(F.col("cluster") == -1).select(key), [key])
    both = join_on(unusual, values.select(key, *features), [key])
    farthest = F.greatest(*[F.abs(F.col(f"z_{f}")) for f in features])
    cause = F.coalesce(*[
        F.when(F.abs(F.col(f"z_{f}")) >= farthest - 1e-9, F.struct(
            F.lit(f).alias("cause"), F.coalesce(F.col(f).cast("double"), F.lit(0.0)).alias("value"),
            F.col(f"z_{f}").alias("z")))
        for f in features])
    return both.select(F.lit(entity).alias("entity"), F.col(key).cast("string").alias("entity_key"), cause.alias("_c")).select(
        "entity", "entity_key", "_c.*")


def cluster_members(labelled: DataFrame, name_col: str, count_name: str, list_name: str) -> DataFrame:
    """Per cluster: caption, member count and member names sorted by code point, null last."""
    name = F.col(name_col)
    grouped = labelled.groupBy("cluster").agg(
        F.count(F.lit(1)).alias(count_name),
        F.array_sort(F.collect_list(name)).alias("_names"),
        F.max(name.isNull().cast("int")).alias("_has_null"),
    )
    names = F.when(F.col("_has_null") == 1, F.concat(F.col("_names"), F.array(F.lit(None).cast("string")))).otherwise(
        F.col("_names")
    )
    return grouped.select("cluster", caption(F.col("cluster")).alias("caption"), count_name, names.alias(list_name))


def cluster_shares(labelled: DataFrame, size_name: str) -> DataFrame:
    """Per cluster: caption, size, percentage share to one place, rank by size (ties by cluster)."""
    sizes = labelled.groupBy("cluster").agg(F.count(F.lit(1)).alias(size_name))
    total = labelled.agg(F.count(F.lit(1)).alias("_total"))
    with_total = join_on(sizes, F.broadcast(total), [])
    share = round_half_even(F.lit(100.0) * F.col(size_name) / F.col("_total"), 1)
    ranked = index_by_order(with_total, [F.col(size_name).desc(), F.col("cluster").asc()], "_pos")
    return ranked.select(
        "cluster",
        caption(F.col("cluster")).alias("caption"),
        size_name,
        share.alias("share_pct"),
        (F.col("_pos") + 1).cast("int").alias("size_rank"),
    )


def cluster_points(labelled: DataFrame, key: str, axes: Sequence[str]) -> DataFrame:
    """Plot-ready points: key, the axes, cluster, a noise flag and the cluster caption."""
    c = F.col("cluster")
    return labelled.select(
        key, *axes, "cluster", (c == -1).alias("is_noise"), caption(c).alias("caption")
    )


def segment_report(labelled: DataFrame, key: str, name_col: str, features: Sequence[str], eps: float,
                   method: str) -> DataFrame:
    """A readable segmentation report as ordered text lines: (section, position, line).

    Section 0 holds the totals and the radius; then each cluster, in label order
    with outliers first, gets a heading with its size and feature means followed
    by one line per member, in key order.
    """
    summary = cluster_summary(labelled)
    head = summary.select(
        F.lit(-2).cast("long").alias("cluster"),
        F.lit(0).cast("long").alias("position"),
        F.format_string(
            "Suppliers: %d, segments: %d, unusual: %d, eps: %.4f (%s)",
            F.col("total"), F.col("clusters"), F.col("outliers"), F.lit(float(eps)), F.lit(method),
        ).alias("line"),
    )
    profile = cluster_profile(labelled, features, "_size")
    mean_text = F.concat_ws(", ", *[F.format_string(f"{f}=%.2f", F.col(f)) for f in features])
    headings = profile.select(
        "cluster",
        F.lit(0).cast("long").alias("position"),
        F.format_string("%s: %d members; means %s", caption(F.col("cluster")), F.col("_size"), mean_text).alias("line"),
    )
    members = index_by_order(labelled, [F.col(key).asc_nulls_last()], "_pos", ["cluster"])
    member_text = F.concat_ws(
        ", ",
        *[F.format_string(f"{f}=%s", F.col(f).cast("string")) for f in features],
    )
    member_lines = members.select(
        "cluster",
        (F.col("_pos") + 1).alias("position"),
        F.format_string("  %s %s: %s", F.col(key).cast("string"), F.coalesce(F.col(name_col), F.lit("")), member_text).alias("line"),
    )
    lines = head.unionByName(headings).unionByName(member_lines)
    return lines.select(
        F.col("cluster").alias("section"), "position", "line"
    )
