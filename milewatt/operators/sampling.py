"""Household-level sampling of the survey tables."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count_if,
    lit,
    shiftright,
    xxhash64,
)

from milewatt.functions.codes import or_zero
from milewatt.operators.joins import broadcast_or_salted_join, labelled_union
from milewatt.operators.ordered import OrderedGroups
from milewatt.sources.schemas import SCHEMAS


def _sampling_hash(seed: int) -> Column:
    """Return a seeded hash of ``houseid``, which is the same for a household in every table."""
    return xxhash64(lit(seed), "houseid")


def sample_households(
    households: DataFrame, one_in: int = 10, seed: int = 0
) -> DataFrame:
    """Sample exactly ``ceil(n / one_in)`` of each month's n households.

    ``sampling_factor`` is the inverse of the month's sampling rate. The households with the lowest hashes are selected,
    so the sample depends on the seed and the ids, not on row order or partitioning.
    """
    if one_in < 1:
        raise ValueError("one_in must be at least 1")
    hashed = households.select("houseid", "tdaydate", _sampling_hash(seed).alias("lot"))
    ranked = OrderedGroups(hashed, ["tdaydate"], ["lot", "houseid"]).with_position(
        "place"
    )
    group_size = col("group_size")
    quota = ceil(group_size / one_in)
    return ranked.filter(col("place") < quota).select(
        "houseid", "tdaydate", (group_size / quota).alias("sampling_factor")
    )


def filter_to_sampled_households(
    tables: Mapping[str, DataFrame], sample: DataFrame, seed: int = 0
) -> dict[str, DataFrame]:
    """Filter each travel table to the households in ``sample``, which should be a materialized table.

    The sampled hashes cover few of the 65,536 possible 16-bit prefixes. Broadcasting those prefixes filters out most
    other rows during the scan, so little more than the sample itself reaches the exact join.
    """
    hash_prefix = shiftright(_sampling_hash(seed), 48)
    sampled_prefixes = broadcast(
        sample.select(hash_prefix.alias("occupied")).distinct()
    )

    def filter_table(name: str, df: DataFrame) -> DataFrame:
        candidates = df.join(
            sampled_prefixes, hash_prefix == col("occupied"), "left_semi"
        )
        return broadcast_or_salted_join(
            candidates,
            sample.select("houseid"),
            ["houseid"],
            SCHEMAS[name].key,
            "left_semi",
        )

    return {name: filter_table(name, df) for name, df in tables.items()}


def with_row_counts(
    households: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Add one column per table, named after the table, with each household's row count."""
    ids = labelled_union(
        {name: df.select("houseid") for name, df in tables.items()}, "table"
    )
    counts = ids.groupBy("houseid").agg(
        *[count_if(col("table") == name).alias(name) for name in tables]
    )
    return households.join(counts, "houseid", "left").withColumns(
        {name: or_zero(col(name)) for name in tables}
    )
