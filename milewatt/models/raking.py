"""Calibrate household weights to national totals by iterative proportional fitting (raking)."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, map_from_arrays

from milewatt.functions.codes import is_usable_weight
from milewatt.operators.joins import broadcast_or_salted_join
from milewatt.workspace import nested_literal, materialize

logger = logging.getLogger(__name__)

MARGINS = ("census_r", "urbrur", "homeown", "travday")


@dataclass(frozen=True)
class RakingResult:
    """Calibrated weights and convergence status of a raking run.

    Attributes:
        weights: Each household's ``raked_weight`` and ``adjustment`` (raked weight divided by sampling weight).
        passes: Number of full passes over the margins.
        totals_met: Whether every category converged to its control total within the tolerance.
    """

    weights: DataFrame
    passes: int
    totals_met: bool


def _collect_margin_targets(
    control_totals: DataFrame, margins: Sequence[str]
) -> dict[str, dict[str, int]]:
    """Collect the positive control totals to the driver, keyed by margin and category."""
    valid_totals = control_totals.filter(
        col("margin").isin(list(margins)) & (col("total_households") > 0)
    )
    targets: dict[str, dict[str, int]] = {margin: {} for margin in margins}
    for row in valid_totals.collect():
        targets[row.margin][row.category] = row.total_households
    return targets


def _weight_to_target_ratios(
    cells: DataFrame, targets: Mapping[str, Mapping[str, int]]
) -> dict[str, dict[str, float]]:
    """Return the ratio of summed weight to control total for each margin and category present in ``cells``."""
    categories = explode(map_from_arrays(lit(list(targets)), array(*targets)))
    margin_ratios: dict[str, dict[str, float]] = {margin: {} for margin in targets}
    for margin, category, weight in (
        cells.select(categories, "weight")
        .groupBy("key", "value")
        .sum("weight")
        .collect()
    ):
        margin_ratios[margin][category] = weight / targets[margin][category]
    return margin_ratios


def rake(
    households: DataFrame,
    control_totals: DataFrame,
    margins: Sequence[str] = MARGINS,
    tolerance: float = 1e-8,
    max_passes: int = 50,
) -> RakingResult:
    """Scale the weights one margin at a time until each category sums to its control total.

    Households with an unusable weight or a code that has no control total are excluded, as are empty categories.
    Households with the same codes get the same adjustment, so weights are pre-aggregated into one cell per observed
    combination. Each step aggregates these cells and yields one factor per row of the control totals.
    """
    targets = _collect_margin_targets(control_totals, margins)
    sample = households.filter(is_usable_weight(col("wthhfin")))
    for margin in margins:
        sample = sample.filter(col(margin).isin(list(targets[margin])))
    initial_weight = F.sum("wthhfin")
    cells = materialize(
        sample.groupBy(*margins).agg(
            initial_weight.alias("start"), initial_weight.alias("weight")
        )
    )
    margin_ratios = _weight_to_target_ratios(cells, targets)
    passes, converged = 0, False
    while passes < max_passes and not converged:
        for margin in margins:
            category_ratio = nested_literal(
                margin_ratios[margin], "map<string, double>"
            )[col(margin)]
            cells = cells.withColumn("weight", col("weight") / category_ratio)
            margin_ratios = _weight_to_target_ratios(cells, targets)
        cells = materialize(cells)
        passes += 1
        converged = all(
            abs(ratio - 1) <= tolerance
            for ratios in margin_ratios.values()
            for ratio in ratios.values()
        )
    logger.log(
        logging.INFO if converged else logging.WARNING,
        "Totals met after %d passes: %s",
        passes,
        converged,
    )

    adjustments = cells.select(
        *margins, (col("weight") / col("start")).alias("adjustment")
    )
    adjusted = broadcast_or_salted_join(sample, adjustments, margins, ["houseid"])
    raked_weight = (col("wthhfin") * col("adjustment")).alias("raked_weight")
    return RakingResult(
        adjusted.select("houseid", raked_weight, "adjustment"), passes, converged
    )
