"""Column expressions shared by the operators."""

from scorewatch.functions.columns import (
    all_finite,
    exact_ratio,
    feature_problem,
    hash_split_bucket,
    is_finite,
    label_to_double,
    normalized_score,
    vector_element,
)
