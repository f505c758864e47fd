"""Filtering on columns that are expensive to compute."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter `df` by `condition`, blocking predicate pushdown so the referenced columns are not recomputed.

    The optimizer pushes a plain filter below its input projection and inlines every expression it
    references, so JSON would be parsed once per reference. Filters on generator output are never pushed down.
    """
    return (
        df.withColumn("_keep", F.explode(F.array(condition)))
        .filter("_keep")
        .drop("_keep")
    )
