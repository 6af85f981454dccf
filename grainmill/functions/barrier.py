"""Optimizer barrier that prevents an expensive expression from being evaluated more than once per row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def evaluate_once(rows: DataFrame, name: str, expensive: Column) -> DataFrame:
    """Add a column like `withColumn`, but prevent downstream filters from re-evaluating its expression.

    Predicate pushdown inlines projected expressions into filters; wrapping the expression in a generator blocks it.
    """
    return rows.withColumn(name, F.explode(F.array(expensive)))
