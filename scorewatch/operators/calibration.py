"""From scores to observed probabilities: the best non-decreasing fit.

Neighbouring scores whose shares of positives fall are pooled until the shares rise strictly.
The order of pooling doesn't matter, so ranges of scores are pooled first, each in its own task,
and what is left of them is pooled again. Shares are compared as fractions, so the steps are exact.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from scorewatch.operators.binary import labelled_scores
from scorewatch.operators.ordered import session_ranges
from scorewatch.session import ship_package

Step = tuple[float, float, int, int]


def pool(steps: Iterable[Step]) -> list[Step]:
    """Steps (lowest and highest score, pairs, positives) in ascending order, pooled so that the
    share of positives rises strictly."""
    out: list[Step] = []
    for low, high, pairs, positives in steps:
        while out and out[-1][3] * pairs >= positives * out[-1][2]:
            low, _, n, p = out.pop()
            pairs, positives = pairs + n, positives + p
        out.append((low, high, pairs, positives))
    return out


def _pooler(groups: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by group and score. Of the current group, only its steps are held."""
        group, steps, schema = None, [], None

        def out() -> pa.RecordBatch:
            columns = [*([g] * len(steps) for g in group), *zip(*steps)]
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)
        for batch in batches:
            schema, at = batch.schema, 0
            keys = list(zip(*(batch.column(i).to_pylist() for i in range(groups)))) or [()] * batch.num_rows
            rows = list(zip(*(batch.column(i).to_pylist() for i in range(groups, groups + 4))))
            while at < len(rows):
                end = at + 1
                while end < len(rows) and keys[end] == keys[at]:
                    end += 1
                if steps and keys[at] != group:
                    yield out()
                    steps = []
                group, steps, at = keys[at], pool([*steps, *rows[at:end]]), end
        if steps:
            yield out()
    return run


def calibrated_steps(df: DataFrame, by: Sequence[str] = (), score: str = "score", label: str = "label",
                     ranges: int | None = None) -> DataFrame:
    """``by..., score_from, score_to, pairs, positives, calibrated`` per step of the fit.

    Within a ``by`` group, ``calibrated`` is the non-decreasing function of the score with the
    least squared error against the labels (1 for positives, 0 for others); scores with equal
    values form one step. Pairs with a null or NaN score or a null label are left out, and -0.0
    is 0.0. ``ranges`` says how many tasks pool first (the session's shuffle partitions unless
    given) and changes no result. What they leave, far fewer steps than scores, is pooled in one
    task per group.
    """
    ship_package(df.sparkSession)
    by = list(by)
    ranges = session_ranges(df) if ranges is None else ranges
    pairs = labelled_scores(df, score, label, by)
    steps = pairs.groupBy(*by, "score").agg(F.count("*").alias("pairs"), F.sum("pos").alias("positives")).select(
        *by, F.col("score").alias("score_from"), F.col("score").alias("score_to"), "pairs", "positives")
    schema = StructType([*[pairs.schema[c] for c in by], StructField("score_from", DoubleType()),
                         StructField("score_to", DoubleType()), StructField("pairs", LongType()),
                         StructField("positives", LongType())])
    order = [*by, "score_from"]
    parts = steps.repartitionByRange(ranges, *order).sortWithinPartitions(*order).mapInArrow(_pooler(len(by)), schema)
    whole = parts.repartition(*by) if by else parts.coalesce(1)
    pooled = whole.sortWithinPartitions(*order).mapInArrow(_pooler(len(by)), schema)
    return pooled.withColumn("calibrated", F.col("positives") / F.col("pairs"))
