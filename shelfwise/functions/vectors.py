"""Dense vector arithmetic on ``array<float>`` columns, computed in double."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def dot(a: Column, b: Column, dim: int | None = None) -> Column:
    """Dot product of two equal-length arrays, accumulated in double.

    With ``dim`` (the usual vector length, e.g. a model's rank) the sum is
    written out element by element, which stays inside whole-stage code
    generation and runs several times faster than the general form; vectors
    of another length still take the general form.
    """
    products = F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double"))
    general = F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)
    if not dim:
        return general
    explicit = reduce(operator.add, [a[i].cast("double") * b[i].cast("double") for i in range(dim)])
    same_length = (F.size(a) == F.lit(dim)) & (F.size(b) == F.lit(dim))
    return F.when(same_length, explicit).otherwise(general)


def vector_length(df: DataFrame, column: str = "features") -> int | None:
    """Length of the first vector in ``df`` (one row read), or None when empty."""
    row = df.select(F.size(column).alias("d")).first()
    return None if row is None or row["d"] is None or row["d"] < 0 else int(row["d"])


def squared_norm(a: Column) -> Column:
    return F.aggregate(a, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double"))


def norm(a: Column) -> Column:
    return F.sqrt(squared_norm(a))


def is_zero_vector(a: Column) -> Column:
    """True when every element is zero (an empty vector counts as zero)."""
    return F.forall(a, lambda x: x == F.lit(0.0))


def cosine(a: Column, b: Column) -> Column:
    """dot / (norm * norm); null when either vector is all zeros."""
    return F.try_divide(dot(a, b), norm(a) * norm(b))


def with_cosine(pairs: DataFrame, left: str, right: str, out: str = "similarity") -> DataFrame:
    """Score a table of vector pairs by cosine similarity, in double; null
    when either vector is all zeros."""
    return pairs.withColumn(out, cosine(F.col(left), F.col(right)))
