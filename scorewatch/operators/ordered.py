"""Running totals in a global order without a single-task window.

A window ``sum(...) OVER (PARTITION BY g ORDER BY x)`` puts every row of a group
into one task. When a group holds most of the data (one model, one score log)
that task is the whole job. Here the order column is cut into ranges at
approximate quantiles; running sums are taken inside each (group, range), and
each range adds the totals of the ranges before it from a small table of range
totals. The result is exact: cut points only decide balance, never values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _numbers(values: Sequence[float]) -> Column:
    """A constant array. One text is much lighter to plan than thousands of constants."""
    return F.split(F.lit(",".join(map(repr, values))), ",").cast("array<double>")


def session_ranges(df: DataFrame) -> int:
    """As many ranges as the session shuffles into, so the ordered work spreads like any other."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def cut_points(df: DataFrame, col: str, ranges: int | None = None,
               accuracy: int = 10000) -> list[float]:
    """Sorted distinct approximate quantiles of ``col`` splitting it into ``ranges``
    (the session's shuffle partitions unless given).

    One aggregate pass (partial sketches per task, merged once); returns at most
    ``ranges - 1`` numbers, an empty list for empty input or ``ranges <= 1``.
    """
    ranges = session_ranges(df) if ranges is None else ranges
    if ranges <= 1:
        return []
    fractions = _numbers([i / ranges for i in range(1, ranges)])
    row = df.select(F.percentile_approx(F.col(col), fractions, max(accuracy, 4 * ranges)).alias("q")).first()
    if row is None or row["q"] is None:
        return []
    return sorted({float(v) for v in row["q"] if v is not None and v == v})


def range_index(col, cuts: Sequence[float]) -> Column:
    """Number of cut points strictly below the value, by binary search: the steps grow with the
    logarithm of their number.

    Equal values always get the same index and larger values never get a smaller
    one, so ordering by (index, value) is ordering by value.
    """
    c = F.col(col) if isinstance(col, str) else col
    if not cuts:
        return F.lit(0)
    points = _numbers(cuts)
    steps = [1 << b for b in reversed(range(len(cuts).bit_length()))]
    return F.aggregate(F.array(*[F.lit(s) for s in steps]), F.lit(0), lambda found, step: found + F.when(
        F.get(points, found + step - 1) < c, step).otherwise(0))


def running_totals(df: DataFrame, by: Sequence[str], order_col: str,
                   values: Sequence[str], descending: bool = False,
                   cuts: Sequence[float] | None = None,
                   ranges: int | None = None,
                   then_by: Sequence[str] = ()) -> DataFrame:
    """Add inclusive running sums of ``values`` within each ``by`` group.

    Rows are taken in ``order_col`` order (descending when asked), ties broken by
    ``then_by`` (ascending); the order must be total within a group. Added columns: ``cum_<v>`` (running sum),
    ``total_<v>`` (group total), ``position`` (1-based rank in the order) and
    ``group_rows`` (rows in the group). ``cuts`` may be given (for example computed
    on the rows before an aggregation); otherwise they are taken from ``df``.
    """
    by = list(by)
    values = list(values)
    if cuts is None:
        cuts = cut_points(df, order_col, ranges)
    order = F.col(order_col).desc() if descending else F.col(order_col).asc()
    if not cuts:
        # One range: a plain window per group (right when every group is small).
        ordered = Window.partitionBy(*by).orderBy(order, *[F.col(c).asc() for c in then_by])
        upto = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        whole = Window.partitionBy(*by)
        return df.select(
            *df.columns,
            *[F.sum(v).over(upto).alias(f"cum_{v}") for v in values],
            *[F.sum(v).over(whole).alias(f"total_{v}") for v in values],
            F.row_number().over(ordered).alias("position"),
            F.count(F.lit(1)).over(whole).alias("group_rows"),
        )
    idx = range_index(order_col, cuts)
    seg = (F.lit(len(cuts)) - idx) if descending else idx
    d = df.withColumn("_seg", seg)

    part = Window.partitionBy(*by, "_seg").orderBy(order, *[F.col(c).asc() for c in then_by])
    running = part.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inner = d.select(
        "*",
        *[F.sum(v).over(running).alias(f"_in_{v}") for v in values],
        F.row_number().over(part).alias("_in_pos"),
    )

    seg_tot = d.groupBy(*by, "_seg").agg(
        *[F.sum(v).alias(f"_seg_{v}") for v in values],
        F.count(F.lit(1)).alias("_seg_rows"),
    )
    before = Window.partitionBy(*by).orderBy("_seg").rowsBetween(
        Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*by)
    offsets = seg_tot.select(
        *[F.col(b).alias(f"_k_{i}") for i, b in enumerate(by)],
        F.col("_seg").alias("_k_seg"),
        *[F.coalesce(F.sum(f"_seg_{v}").over(before), F.lit(0)).alias(f"_off_{v}")
          for v in values],
        F.coalesce(F.sum("_seg_rows").over(before), F.lit(0)).alias("_off_pos"),
        *[F.sum(f"_seg_{v}").over(whole).alias(f"total_{v}") for v in values],
        F.sum("_seg_rows").over(whole).alias("group_rows"),
    )
    cond = F.col("_seg") == F.col("_k_seg")
    for i, b in enumerate(by):
        cond = cond & inner[b].eqNullSafe(F.col(f"_k_{i}"))
    joined = inner.join(offsets, cond, "inner")
    out = joined.select(
        *df.columns,
        *[(F.col(f"_off_{v}") + F.col(f"_in_{v}")).alias(f"cum_{v}") for v in values],
        *[F.col(f"total_{v}") for v in values],
        (F.col("_off_pos") + F.col("_in_pos")).alias("position"),
        F.col("group_rows"),
    )
    return out
