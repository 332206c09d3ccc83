import pytest
from pyspark.sql.functions import col, lit

from milewatt.operators.sweeps import sum_by_threshold
from tests.support import assert_same_rows, table

MILES = [0, 0.00001, 2.99999, 3, 3.00001, 6, 7, 11.5, 12, 12.00001, 999999999, None]


@pytest.mark.parametrize("thresholds", [[3, 6, 12], [12, 7, 7], [1]])
@pytest.mark.parametrize("inclusive", [False, True])
def test_sum_by_threshold_matches_brute_force_counts(spark, thresholds, inclusive):
    trips = table(spark, "trips", [{"trpmiles": miles} for miles in MILES])
    counts = sum_by_threshold(
        trips, col("trpmiles"), thresholds, {"trips": lit(1)}, inclusive=inclusive
    )
    expected = []
    for threshold in set(thresholds):
        within = sum(
            miles < threshold or (inclusive and miles == threshold)
            for miles in MILES
            if miles is not None
        )
        expected.append((threshold, within, len(MILES) - within, len(MILES)))
    assert_same_rows(
        counts.select("threshold", "within.trips", "beyond.trips", "overall.trips"),
        expected,
    )


@pytest.mark.parametrize("thresholds", [[], [0], [2.5]])
def test_rejects_empty_non_positive_or_fractional_thresholds(spark, thresholds):
    with pytest.raises(ValueError):
        sum_by_threshold(spark.range(1), col("id"), thresholds, {"rows": lit(1)})
