"""Exact ratios, medians and distinct counts over integer columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, call_function, coalesce, lit, percentile, when

from tierwise.functions import ColumnOrName, as_column


def rounded_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, digits: int
) -> Column:
    """Return the ratio of two counts rounded half up, or null if the denominator is 0.

    Rounding uses integer arithmetic. A ratio such as 201/200 has no exact floating-point
    representation, so rounding it as a float can break the tie in the wrong direction.
    """
    numerator = as_column(numerator).cast("long")
    denominator = as_column(denominator).cast("long")
    scale = 10**digits
    scaled_ratio = call_function(
        "div", numerator * (2 * scale) + denominator, denominator * 2
    )
    return when(denominator != 0, scaled_ratio / float(scale))


def safe_percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``part`` as a percentage of ``total`` to one decimal, or null if ``total`` is 0."""
    return rounded_ratio(as_column(part).cast("long") * 100, total, 1)


def default_if_missing(value: ColumnOrName, default: int | float | str = 0) -> Column:
    """Replace nulls in ``value`` with ``default``."""
    return coalesce(value, lit(default))


def sum_if(condition: Column, value: ColumnOrName) -> Column:
    """Sum ``value`` over the rows matching ``condition``, returning 0 if none match."""
    return default_if_missing(F.sum(when(condition, as_column(value))))


def histogram_median(value: ColumnOrName, frequency: ColumnOrName) -> Column:
    """Aggregate a histogram with one row per distinct value into its exact median."""
    return percentile(value, 0.5, as_column(frequency))


def bitset_agg(bit_index: Column) -> Column:
    """Aggregate integers from 0 to 63 into a 64-bit bitset.

    Its ``bit_count`` is an exact distinct count that merges map-side in eight bytes, avoiding the
    extra shuffle and row expansion of ``count_distinct``.
    """
    return bit_or(
        call_function("shiftleft", lit(1).cast("long"), bit_index.cast("int"))
    )
