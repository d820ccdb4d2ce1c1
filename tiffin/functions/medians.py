"""Exact medians of whole-number measures (days, minutes) without holding a group in memory.

Spark's exact ``percentile`` collects every value of a group into one buffer, which fails for a
group holding a third of all rows.  Here the input is a histogram, one row per group and
distinct value with its weight (a count); a window over each group's histogram - bounded by
the number of distinct values, not by the rows - gives running weights, and the median is the
smallest value whose running weight reaches the middle rank.  An even total takes the mean of
the two middle values, as the usual definition does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tiffin.functions.exprs import count_decimal, exact_ratio


def ranked_histogram(hist: DataFrame, group: list[str], value: str, weight: str) -> DataFrame:
    """Add ``_cum`` (weight up to and including each value, ascending) and ``_n`` (the group's
    total weight).  Rows with a NULL value must carry weight 0; they never hold the median."""
    in_group = Window.partitionBy(*group)
    running = in_group.orderBy(F.col(value).asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return hist.withColumns(
        {"_cum": F.sum(weight).over(running), "_n": F.sum(weight).over(in_group)}
    )


def median_of(value: str, precision: int = 6) -> Column:
    """Aggregate over :func:`ranked_histogram` rows of one group: the exact median, 1 place."""
    lower = F.floor((F.col("_n") + 1) / 2)
    upper = F.floor(F.col("_n") / 2) + 1
    lo = F.min(F.when((F.col("_n") > 0) & (F.col("_cum") >= lower), F.col(value)))
    hi = F.min(F.when((F.col("_n") > 0) & (F.col("_cum") >= upper), F.col(value)))
    two = F.lit(2).cast(T.DecimalType(1, 0))
    return exact_ratio(count_decimal(lo + hi), two, 1, precision)
