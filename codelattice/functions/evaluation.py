"""Helpers that prevent Spark from re-evaluating expensive expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(value: Column) -> Column:
    """Wrap an expensive expression as a top-level column that is evaluated once per row.

    The optimizer inlines a regular column's expression into every filter that references it, and
    pushes those filters below any repartitioning. It does neither for generator output.
    """
    return F.explode(F.array(value))
