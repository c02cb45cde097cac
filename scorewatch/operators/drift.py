"""Drift of feature values between a baseline and newly arrived rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewatch.functions.columns import is_finite, normalized_score
from scorewatch.operators.ordered import running_totals
from scorewatch.session import materialize


def feature_drift(baseline: DataFrame, arrivals: DataFrame, features: Sequence[str], by: str,
                  ranges: int | None = None) -> DataFrame:
    """Per ``by`` group of arrivals and feature: ``by, feature, finite, invalid, ks``.

    ``ks`` is the largest gap between the cumulative shares of the group's and of the
    baseline's finite values (Kolmogorov-Smirnov); null when either has none. ``invalid``
    counts null, NaN and infinite values.

    The share of a group only changes at its own values, and the baseline's never falls. So
    the gap is largest at such a value or just before it, and the baseline is ranked once
    for all groups instead of being merged with each.
    """
    def long(df: DataFrame, *keep: str) -> DataFrame:
        return df.select(*keep, F.inline(F.array(*[
            F.struct(F.lit(c).alias("feature"), normalized_score(c).alias("value")) for c in features])))

    arrived = long(arrivals, by)
    finite = F.count_if(is_finite("value"))
    sizes = arrived.groupBy(by, "feature").agg(
        finite.alias("finite"), (F.count(F.lit(1)) - finite).alias("invalid"))
    here = materialize(arrived.where(is_finite("value")).groupBy(by, "feature", "value")
                       .agg(F.count(F.lit(1)).alias("n")))
    base = (long(baseline).where(is_finite("value")).withColumn("base", F.lit(1).cast("long"))
            .unionByName(here.select("feature", "value", F.lit(0).cast("long").alias("base"))))
    points = materialize(base.groupBy("feature", "value").agg(F.sum("base").alias("base")))
    ranked = running_totals(points, ["feature"], "value", ["base"], ranges=ranges)
    both = running_totals(here, [by, "feature"], "value", ["n"], ranges=ranges).join(
        ranked.select("feature", "value", "base", "cum_base", "total_base"), ["feature", "value"])
    size, base_size = F.col("total_n"), F.nullif(F.col("total_base"), F.lit(0))
    gap = F.greatest(
        F.abs(F.col("cum_n") / size - F.col("cum_base") / base_size),
        F.abs((F.col("cum_n") - F.col("n")) / size - (F.col("cum_base") - F.col("base")) / base_size))
    return sizes.join(both.groupBy(by, "feature").agg(F.max(gap).alias("ks")), [by, "feature"], "left")
