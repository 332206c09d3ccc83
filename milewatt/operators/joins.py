"""Skew-resistant joins, Bloom filter pruning and union helpers."""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bitwise_not,
    broadcast,
    call_function,
    coalesce,
    col,
    desc,
    explode,
    expr,
    get,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DecimalType,
    StringType,
    StructType,
)

from milewatt.workspace import materialize, get_shuffle_parallelism

HOT_KEY_ROWS = 25_000
BROADCAST_BYTES = 128 * 2**20

_PROBES_PER_HOT_KEY = 32
_MOST_HOT_KEYS = 1000
_HASH_TABLE_ENTRY_BYTES = 48
# Cap the Bloom filter at 2 ** 22 64-bit words, which gives a 2% false positive rate at 25 million keys.
_FILTER_WORD_BITS = 22
_LEAST_FILTER_WORD_BITS = 12
_KEYS_PER_FILTER_WORD = 4
# Each broadcast row has several words of overhead, so pack many filter words into each row.
_FILTER_ROW_BITS = 5
_ONE_SIDED_JOINS = ("inner", "left", "left_semi", "left_anti")


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(lambda left, right: left.unionByName(right), tables)


def labelled_union(tables: Mapping[str, DataFrame], label: str) -> DataFrame:
    """Union DataFrames, prepending a ``label`` column that identifies each row's source."""
    return union_all(
        df.select(lit(name).alias(label), "*") for name, df in tables.items()
    )


def _find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> dict[int, list[int]]:
    """Detect hot keys from a small sample and return their hashes, grouped by the number of salts needed.

    Each key gets about one salt per ``HOT_KEY_ROWS`` rows, which keeps replication low relative to its row count.
    Keys outside the top ``_MOST_HOT_KEYS`` each hold under 0.1% of the rows and are left to AQE skew handling.
    """
    fraction = min(1.0, _PROBES_PER_HOT_KEY / HOT_KEY_ROWS)
    counts = (
        rows.select(*keys)
        .sample(fraction=fraction, seed=0)
        .groupBy(xxhash64(*keys).alias("key_hash"))
        .count()
    )
    key_loads = counts.select(
        "key_hash", (col("count") / fraction / HOT_KEY_ROWS).alias("load")
    )
    max_salts = 4 * get_shuffle_parallelism(rows.sparkSession)
    hashes_by_salt_count = defaultdict(list)
    for key_hash, load in (
        key_loads.filter(col("load") >= 1).orderBy(desc("load")).take(_MOST_HOT_KEYS)
    ):
        hashes_by_salt_count[min(2 ** int(load).bit_length(), max_salts)].append(
            key_hash
        )
    return hashes_by_salt_count


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
    probe: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` with one row per key, when both may be too large to broadcast.

    Keys with roughly ``HOT_KEY_ROWS`` rows or more are salted with a hash of ``salt_cols``, and only those keys are
    replicated in ``table``. The result equals a regular join regardless of which keys are detected as hot.
    Detection costs one extra scan of the join keys in ``rows``. Pass ``probe`` to scan a cheaper source of those keys.

    Neither side is ever broadcast. Without a hint, the planner can underestimate the in-memory size of a few columns
    from a wide, highly compressed table by 100x and try to broadcast them.

    Use this when row-level output is needed. If only totals are needed, aggregate before joining.
    """
    if how not in _ONE_SIDED_JOINS:
        raise ValueError(f"A lookup can't be a {how!r} join")
    hot_keys = _find_hot_keys(rows if probe is None else probe, keys)
    if not hot_keys:
        return rows.join(table.hint("merge"), list(keys), how)
    num_salts = coalesce(
        *[when(xxhash64(*keys).isin(hashes), n) for n, hashes in hot_keys.items()],
        lit(1),
    )
    salted = rows.withColumn("_salt", pmod(F.hash(*salt_cols), num_salts))
    replicated = table.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return salted.join(replicated.hint("merge"), [*keys, "_salt"], how).drop("_salt")


def _estimate_size_bytes(value: Column, data_type: DataType) -> Column:
    """Return an upper bound on a value's size in a Spark row: an 8-byte slot plus any variable-length data."""
    if isinstance(data_type, StructType):
        data_bytes = sum(
            (
                _estimate_size_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            lit(8),
        )
    elif isinstance(data_type, ArrayType):
        element_sizes = transform(
            value,
            lambda element: _estimate_size_bytes(element, data_type.elementType) + 1,
        )
        data_bytes = aggregate(
            element_sizes, lit(16).cast("bigint"), lambda total, size: total + size
        )
    elif isinstance(data_type, (StringType, BinaryType)):
        data_bytes = octet_length(value).cast("bigint") + 7
    else:
        data_bytes = lit(16 if isinstance(data_type, DecimalType) else 0)
    return coalesce(data_bytes, lit(0)).cast("bigint") + 8


def is_broadcastable(table: DataFrame) -> bool:
    """Return whether a stored or materialized table fits in ``BROADCAST_BYTES``, by measuring all its values.

    The planner relies on file size, which is a poor estimate for repetitive data that compresses well.
    """
    row_bytes = (
        _estimate_size_bytes(struct("*"), table.schema) + _HASH_TABLE_ENTRY_BYTES
    )
    return (table.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_BYTES


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint if the table ``is_broadcastable``, otherwise a sort-merge join hint."""
    return broadcast(table) if is_broadcastable(table) else table.hint("merge")


def broadcast_or_salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Use a broadcast join if the table ``is_broadcastable``, otherwise fall back to ``salted_join``."""
    if is_broadcastable(table):
        return rows.join(broadcast(table), list(keys), how)
    return salted_join(rows, table, keys, salt_cols, how)


def _build_bloom_filter(
    table: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, Column]:
    """Return a broadcast Bloom filter of a stored table's keys, and the join condition that tests membership."""
    index_bits = (table.count() // _KEYS_PER_FILTER_WORD).bit_length()
    index_bits = min(max(index_bits, _LEAST_FILTER_WORD_BITS), _FILTER_WORD_BITS)
    digest = xxhash64(*keys)
    word_idx = shiftrightunsigned(digest, 64 - index_bits)
    row = shiftright(word_idx, _FILTER_ROW_BITS)
    offset = word_idx.bitwiseAND(2**_FILTER_ROW_BITS - 1).cast("int")
    one = lit(1).cast("bigint")
    bits = [
        call_function(
            "shiftleft", one, shiftright(digest, i).bitwiseAND(63).cast("int")
        )
        for i in (0, 6, 12)
    ]
    mask = reduce(lambda left, right: left.bitwiseOR(right), bits)
    key_masks = table.select(
        row.alias("_row"), offset.alias("_place"), mask.alias("_mask")
    )
    words = ", ".join(
        f"bit_or(if(_place = {i}, _mask, 0))" for i in range(2**_FILTER_ROW_BITS)
    )
    bloom = materialize(
        key_masks.repartition("_row")
        .groupBy("_row")
        .agg(expr(f"array({words})").alias("_words"))
    )
    return broadcast(bloom), (row == col("_row")) & (
        bitwise_not(get("_words", offset)).bitwiseAND(mask) == 0
    )


def apply_bloom_filter(
    rows: DataFrame, table: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep ``rows`` whose keys are in a stored ``table``, plus false positives. Skew-safe: rows are not shuffled."""
    return rows.join(*_build_bloom_filter(table, keys), "left_semi")


def sparse_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join ``rows`` without hot keys to a stored ``table`` that matches few of them, shuffling only likely matches.

    If the table ``is_broadcastable``, it is broadcast. Otherwise a bounded-size Bloom filter is broadcast to prefilter
    ``rows``. Left and anti joins scan ``rows`` a second time to recover those the filter rejected.
    """
    if how not in _ONE_SIDED_JOINS:
        raise ValueError(f"A sparse join can't be a {how!r} join")
    if is_broadcastable(table):
        return rows.join(broadcast(table), list(keys), how)
    bloom, might_contain = _build_bloom_filter(table, keys)
    joined = rows.join(bloom, might_contain, "left_semi").join(
        table.hint("merge"), list(keys), how
    )
    if how in ("inner", "left_semi"):
        return joined
    return joined.unionByName(
        rows.join(bloom, might_contain, "left_anti"), allowMissingColumns=True
    )
