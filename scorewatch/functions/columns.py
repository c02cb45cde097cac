"""Column-level helpers: vector access, finiteness checks, hashing and exact ratios."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def vector_element(col, index: int) -> Column:
    """Zero-based element of an ML vector or array column (``probability[1]``)."""
    c = _col(col)
    return vector_to_array(c)[index]


def label_to_double(col) -> Column:
    """An integer label as a double; null stays null."""
    return _col(col).cast("double")


def is_finite(col) -> Column:
    """True when the value is not null, not NaN and not +-infinity."""
    c = _col(col)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(INF))


def all_finite(cols: Sequence) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & is_finite(c)
    return cond


def feature_problem(cols: Sequence) -> Column:
    """The first reason a row cannot be scored, or null when every feature is finite.

    Reasons in order: ``null_feature``, ``nan_feature``, ``infinite_feature``.
    """
    cs = [_col(c) for c in cols]
    any_null = F.lit(False)
    any_nan = F.lit(False)
    any_inf = F.lit(False)
    for c in cs:
        any_null = any_null | c.isNull()
        any_nan = any_nan | F.coalesce(F.isnan(c), F.lit(False))
        any_inf = any_inf | F.coalesce(F.abs(c) == F.lit(INF), F.lit(False))
    return (F.when(any_null, F.lit("null_feature"))
            .when(any_nan, F.lit("nan_feature"))
            .when(any_inf, F.lit("infinite_feature")))


def id_hash(id_col, seed: int) -> Column:
    """The first 8 hex digits of md5('<seed>:' || id) as a number. A null id hashes as the empty
    text. It depends only on the id, whatever the partitioning."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(_col(id_col), F.lit("")))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def hash_split_bucket(id_col, seed: int) -> Column:
    """Bucket 0..9999 of an id: all its rows share one."""
    return id_hash(id_col, seed) % 10000


def normalized_score(col) -> Column:
    """A score as double with -0.0 folded into 0.0, so both are one threshold."""
    c = _col(col).cast("double")
    return F.when(c == 0.0, F.lit(0.0)).otherwise(c)


def exact_ratio(num, den) -> Column:
    """num / den as decimal(38, 24): equal fractions give equal keys and distinct
    fractions with denominators up to 1e12 give distinct keys, so ``max`` over it
    compares ratios of counts exactly."""
    n = _col(num).cast("decimal(38,24)")
    d = _col(den).cast("decimal(13,0)")
    return n / d
