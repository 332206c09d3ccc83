"""Skew-resistant window operations: running totals, row numbers and lag/lead over groups of any size.

A regular window sends each group to a single task, which fails when one diary, state or month dominates the table.
This module range-partitions oversized groups into *slices* of consecutive rows. The window runs per slice, and a
summary table with a few rows per slice propagates totals and edge rows across slice boundaries (cuts). Boundaries are
literals in the query plan, so retried tasks see the same slices, and their placement never affects the result.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_list,
    from_json,
    get,
    lead,
    lit,
    size,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from milewatt.functions.codes import or_zero
from milewatt.workspace import get_shuffle_parallelism

MIN_SLICE_ROWS = 25_000
SLICES_PER_TASK = 8
_PROBES_PER_SLICE = 16
# Cap the slice count to bound the sample, boundary list and broadcast summary. Past this, slices grow instead.
_MOST_SLICES = 20_000


class OrderedGroups:
    """Window operations over ``rows``, partitioned by ``keys`` (empty for a global window) and sorted by ``order``.

    ``order`` must be unique within each group. The input is scanned up to four times, so pass a stored or
    materialized table. If no group is larger than a slice, each method reduces to a single regular window.

    Attributes:
        cut_count: Number of slice boundaries across all oversized groups.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> None:
        self._keys = list(keys)
        self._order = list(order)
        bounds = self._choose_cuts(rows)
        self.cut_count = bounds.size if bounds else 0
        self._rows = self._slice(rows, bounds) if self.cut_count else rows
        self._within_slice = Window.partitionBy(
            *keys, *(["_slice"] if self.cut_count else [])
        ).orderBy(*order)

    def with_totals(
        self, amount: Column, before: str, total_col: str = "group_total"
    ) -> DataFrame:
        """Add the sum of ``amount`` over preceding rows as ``before``, and over the whole group as ``total_col``."""

        def build_sums(measure: Column, window: WindowSpec) -> dict[str, Column]:
            frame_ends = {before: -1, total_col: Window.unboundedFollowing}
            return {
                name: or_zero(
                    F.sum(measure).over(
                        window.rowsBetween(Window.unboundedPreceding, frame_end)
                    )
                )
                for name, frame_end in frame_ends.items()
            }

        rows = self._rows.withColumns(build_sums(amount, self._within_slice))
        if not self.cut_count:
            return rows
        slice_totals = (
            self._rows.filter("_is_cut")
            .groupBy(*self._keys, "_slice")
            .agg(F.sum(amount).alias("_amount"))
        )
        carry_cols = build_sums(
            col("_amount"), Window.partitionBy(*self._keys).orderBy("_slice")
        )
        merged_cols = {
            before: col(before) + or_zero(col("_carried")[before]),
            total_col: coalesce(col("_carried")[total_col], total_col),
        }
        return (
            self._hand_over(rows, slice_totals, ["_slice"], carry_cols)
            .withColumns(merged_cols)
            .drop("_carried")
        )

    def with_position(self, name: str) -> DataFrame:
        """Add the zero-based row number within each group as ``name``, plus ``group_size``. Both are bigints."""
        return self.with_totals(lit(1), name, "group_size")

    def with_neighbours(
        self, columns: Sequence[str], offsets: Mapping[str, int]
    ) -> DataFrame:
        """For each named offset, add a struct of ``columns`` from the row at that offset, or null if there is none.

        An offset of -1 is the previous row (lag), and 1 is the next row (lead).
        """

        def build_neighbour_cols(window: WindowSpec) -> dict[str, Column]:
            return {
                name: lead(struct(*columns), offset).over(window)
                for name, offset in offsets.items()
            }

        rows = self._rows.withColumns(build_neighbour_cols(self._within_slice))
        if not self.cut_count:
            return rows
        # If an offset crosses a boundary, both rows and all rows between are near a slice edge, so edge rows suffice.
        margin = max(map(abs, offsets.values()))
        near_start, near_end = (
            lead("_slice", sign * margin).over(self._within_slice).isNull()
            for sign in (-1, 1)
        )
        edge_rows = (
            self._rows.filter("_is_cut")
            .withColumn("_is_edge", near_start | near_end)
            .filter("_is_edge")
        )
        carry_cols = build_neighbour_cols(
            Window.partitionBy(*self._keys).orderBy(*self._order)
        )
        merged_cols = {name: coalesce(name, col("_carried")[name]) for name in offsets}
        return (
            self._hand_over(rows, edge_rows, self._order, carry_cols)
            .withColumns(merged_cols)
            .drop("_carried")
        )

    def _points(self, rows: DataFrame) -> tuple[DataFrame, list[str]]:
        """Return the rows with their key hash as ``_group``, and the columns that define the global sort order."""
        return rows.withColumn("_group", xxhash64(lit(0), *self._keys)), [
            "_group",
            *self._order,
        ]

    def _choose_cuts(self, rows: DataFrame) -> Row | None:
        """Choose evenly spaced slice boundaries within oversized groups, using a bounded-size sample.

        Returns the sorted boundaries as ``json``, their count as ``size``, and their distinct ``groups``.
        """
        row_count = rows.count()
        num_slices = min(
            SLICES_PER_TASK * get_shuffle_parallelism(rows.sparkSession), _MOST_SLICES
        )
        rows_per_slice = max(MIN_SLICE_ROWS, row_count // num_slices)
        if row_count <= 2 * rows_per_slice:
            return None
        stride = min(_PROBES_PER_SLICE, rows_per_slice)
        sample = rows.select(*self._keys, *self._order).sample(
            fraction=stride / rows_per_slice, seed=0
        )
        hashed_sample, sort_cols = self._points(sample)

        def is_boundary(point: Column, index: Column) -> Column:
            return (index % stride == 0) & (
                point["_group"] == get("points", index - stride)["_group"]
            )

        return (
            hashed_sample.agg(
                sort_array(collect_list(struct(*sort_cols))).alias("points")
            )
            .select(F.filter("points", is_boundary).alias("cuts"))
            .select(
                to_json("cuts").alias("json"),
                size("cuts").alias("size"),
                array_distinct("cuts._group").alias("groups"),
            )
            .first()
        )

    def _slice(self, rows: DataFrame, bounds: Row) -> DataFrame:
        """Flag rows in sliced groups and assign each a slice index by binary search over the boundaries."""
        rows, sort_cols = self._points(rows)
        bounds_array = from_json(
            lit(bounds.json), ArrayType(rows.select(*sort_cols).schema)
        )

        def advance_search(low: Column, step: Column) -> Column:
            # Compare field by field, nulls first. Inside a lambda, comparing whole structs is ten times slower.
            at_or_after = lit(True)
            for name in reversed(sort_cols):
                bound = get(bounds_array[name], low + step - 1)
                value = col(name)
                at_or_after = when(bound.eqNullSafe(value), at_or_after).otherwise(
                    bound.isNull() | (bound < value)
                )
            return when(
                (low + step <= bounds.size) & at_or_after, low + step
            ).otherwise(low)

        steps = lit([2**power for power in reversed(range(bounds.size.bit_length()))])
        idx = when(col("_is_cut"), aggregate(steps, lit(0), advance_search)).otherwise(
            0
        )
        return (
            rows.withColumn("_is_cut", col("_group").isin(bounds.groups))
            .withColumn("_slice", idx)
            .drop("_group")
        )

    def _hand_over(
        self,
        rows: DataFrame,
        summary: DataFrame,
        match: Sequence[str],
        carry_cols: Mapping[str, Column],
    ) -> DataFrame:
        """Evaluate ``carry_cols`` over ``summary`` (a few rows per slice) and broadcast join them as ``_carried``."""
        # Join on a struct for null-safe equality, consistent with window partitioning.
        join_key = struct(*self._keys, *match).alias("_address")
        lookup = broadcast(
            summary.withColumns(carry_cols).select(
                join_key, struct(*carry_cols).alias("_carried")
            )
        )
        return (
            rows.select("*", join_key)
            .join(lookup, "_address", "left")
            .drop("_address", "_slice", "_is_cut")
        )
