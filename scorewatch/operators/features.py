"""Feature packing and row validity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewatch import FEATURES


def assemble_features(df: DataFrame, cols: Sequence[str] = FEATURES,
                      handle_invalid: str = "error", output: str = "features",
                      as_array: bool = True) -> DataFrame:
    """Pack ordered numeric columns into one feature vector, without scaling or imputation.

    Uses Spark's ``VectorAssembler``: ``error`` fails the job on a null or NaN
    feature, ``skip`` drops such rows, ``keep`` keeps NaN. Infinities and huge
    values pass unchanged. With ``as_array`` the vector is returned as
    ``array<double>`` (the form CSV and parquet consumers accept).
    """
    assembler = VectorAssembler(inputCols=list(cols), outputCol=output,
                                handleInvalid=handle_invalid)
    out = assembler.transform(df)
    if as_array:
        out = out.withColumn(output, vector_to_array(F.col(output)))
    return out
