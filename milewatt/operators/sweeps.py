"""Single-pass aggregation above and below multiple thresholds."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    floor,
    lit,
    sort_array,
    struct,
    when,
)


def normalize_thresholds(values: Sequence[int]) -> list[int]:
    """Sort and deduplicate thresholds or ranges. Raises ``ValueError`` if empty or not all positive integers."""
    if not values or not all(isinstance(value, int) and value > 0 for value in values):
        raise ValueError(
            f"Expected one or more whole numbers of miles above zero, not {values!r}"
        )
    return sorted(set(values))


def explode_thresholds(values: Sequence[int]) -> Column:
    """Return an expression that explodes each row into one row per distinct threshold or range."""
    return explode(expr(f"array({', '.join(map(str, normalize_thresholds(values)))})"))


def bucket_miles(
    miles: Column, thresholds: Sequence[int], inclusive: bool = False
) -> Column:
    """Bucket non-negative miles into the widest uniform bands that preserve every threshold comparison.

    Values are rounded down for ``miles < threshold``, or up for ``miles <= threshold`` if ``inclusive``.
    """
    band_width = math.gcd(*normalize_thresholds(thresholds))
    max_band = max(thresholds) + (band_width if inclusive else 0)
    rounded = (ceil if inclusive else floor)(
        miles.cast("double") / band_width
    ) * band_width
    return when(miles >= max_band, max_band).otherwise(rounded).cast("int")


def sum_by_threshold(
    df: DataFrame,
    miles: Column,
    thresholds: Sequence[int],
    measures: Mapping[str, Column],
    keys: Sequence[str] = (),
    inclusive: bool = False,
) -> DataFrame:
    """Sum each of the bigint or double ``measures`` on both sides of each threshold.

    Returns ``keys``, ``threshold`` and three structs with a field per measure: ``within`` for the rows whose
    ``miles`` are below the threshold (or equal to it, if ``inclusive``), ``beyond`` for all others, including null
    miles, and ``overall``. Without keys, there is one row per threshold even if the input is empty.

    Rows are pre-aggregated by band before the thresholds are exploded, so extra thresholds add almost no cost.
    """
    sums = [
        coalesce(F.sum(measure), lit(0)).alias(name)
        for name, measure in measures.items()
    ]
    bands = df.groupBy(
        *keys, bucket_miles(miles, thresholds, inclusive).alias("band")
    ).agg(*sums)
    histogram = bands.groupBy(*keys).agg(
        sort_array(collect_list(struct("band", *measures))).alias("bands")
    )
    zeros = struct(
        *[lit(0).cast(bands.schema[name].dataType).alias(name) for name in measures]
    )

    def is_within(entry: Column) -> Column:
        threshold = col("threshold")
        return entry["band"].isNotNull() & (
            entry["band"] <= threshold if inclusive else entry["band"] < threshold
        )

    def add_measures(acc: Column, entry: Column) -> Column:
        return struct(*[(acc[name] + entry[name]).alias(name) for name in measures])

    return histogram.withColumn("threshold", explode_thresholds(thresholds)).select(
        *keys,
        "threshold",
        aggregate(F.filter("bands", is_within), zeros, add_measures).alias("within"),
        aggregate(
            F.filter("bands", lambda entry: ~is_within(entry)), zeros, add_measures
        ).alias("beyond"),
        aggregate("bands", zeros, add_measures).alias("overall"),
    )
