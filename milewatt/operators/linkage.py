"""Record linkage: detect trips filed under the wrong household and match them to the right person."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    exists,
    explode,
    get,
    isnotnull,
    lit,
    struct,
    when,
    xxhash64,
)

from milewatt.functions.codes import or_false, or_zero
from milewatt.operators.joins import salted_join, apply_bloom_filter
from milewatt.operators.travel import PERSON_KEY
from milewatt.sources.schemas import TRIPS
from milewatt.workspace import materialize

# Traveller attributes that are denormalized onto each trip and used for matching.
DESCRIPTION = (
    *(
        "tdaydate",
        "travday",
        "hhstate",
        "hh_cbsa",
        "hhfaminc",
        "hh_race",
        "hbppopdn",
        "htppopdn",
        "hhvehcnt",
    ),
    *("r_age", "r_sex", "educ"),
)
MIN_FILED_AGREEMENT = 9

_PATTERN = ["personid", "left_out", "rest"]


def _match_attributes() -> Column:
    return array(*[col(name).cast("string") for name in DESCRIPTION])


def _build_blocking_variants(profiles: DataFrame) -> DataFrame:
    """Explode each row into one variant for its full ``description`` and one per ``left_out`` attribute.

    ``digest`` is a hash of ``personid`` and the remaining attributes.
    """
    indices = range(len(DESCRIPTION))
    hashes = array(
        *[xxhash64("personid", lit(i), col("description")[i]) for i in indices]
    )
    full_digest = reduce(
        lambda left, right: left.bitwiseXOR(right), [col("hashes")[i] for i in indices]
    )
    return (
        profiles.withColumn("hashes", hashes)
        .withColumn("digest", full_digest)
        .withColumn("left_out", explode(lit([-1, *indices])))
        .withColumn(
            "digest", col("digest").bitwiseXOR(or_zero(get("hashes", col("left_out"))))
        )
        .drop("hashes")
    )


def _with_blocking_patterns(variants: DataFrame) -> DataFrame:
    """Add the remaining attributes as ``rest``. Profiles that differ in at most one attribute share a blocking key."""
    remaining = F.filter("description", lambda _, i: i != col("left_out"))
    return variants.withColumn("rest", remaining)


def _find_best_candidates(queries: DataFrame, persons: DataFrame) -> DataFrame:
    """Return the ``best`` agreement, candidate count and lowest ``houseid`` per ``personid`` and ``description``."""
    # Blocking keys that contain a null never match.
    queries = materialize(
        _with_blocking_patterns(_build_blocking_variants(queries)).filter(
            ~exists("rest", lambda value: value.isNull())
        )
    )
    candidates = _build_blocking_variants(
        persons.select(*PERSON_KEY, _match_attributes().alias("description"))
    )
    # Digests only prune candidates before the shuffle. The join compares actual values, so collisions are harmless.
    candidate_counts = (
        _with_blocking_patterns(apply_bloom_filter(candidates, queries, ["digest"]))
        .groupBy(*_PATTERN)
        .agg(count("*").alias("people"), F.min("houseid").alias("houseid"))
    )
    agreement = (len(DESCRIPTION) - (col("left_out") >= 0).cast("int")).alias(
        "agreement"
    )
    # A candidate with one mismatch shares only one blocking key, so without an exact match nobody is double counted.
    return (
        queries.join(candidate_counts.hint("merge"), _PATTERN)
        .groupBy("personid", "description", agreement)
        .agg(F.sum("people").alias("people"), F.min("houseid").alias("houseid"))
        .groupBy("personid", "description")
        .agg(F.max(struct("agreement", "people", "houseid")).alias("best"))
    )


def link_misfiled_trips(trips: DataFrame, persons: DataFrame) -> DataFrame:
    """Return trips with a missing or poorly matching person record, and their best matches with the same ``personid``.

    Agreement is the number of equal ``DESCRIPTION`` columns; nulls never match. A candidate may differ in at most one
    column, and a trip is linked to a household only if the best candidate is unique. Both sides are aggregated before
    the join on blocking keys, which avoids pairwise trip-to-person comparisons without missing any candidate.
    """
    profiles = trips.select(*TRIPS.key, _match_attributes().alias("description"))
    joined = salted_join(
        profiles,
        persons.select(*PERSON_KEY, _match_attributes().alias("filed")),
        PERSON_KEY,
        TRIPS.key,
        "left",
    )
    matches = [
        or_false(col("description")[i] == col("filed")[i])
        for i in range(len(DESCRIPTION))
    ]
    agreement = when(
        isnotnull("filed"), sum(is_match.cast("int") for is_match in matches)
    )
    misfiled = materialize(
        joined.select(
            *TRIPS.key, "description", agreement.alias("filed_agreement")
        ).filter(or_zero(col("filed_agreement")) < MIN_FILED_AGREEMENT)
    )
    profile_key = ["personid", "description"]
    best_candidates = materialize(
        _find_best_candidates(misfiled.select(*profile_key).distinct(), persons)
    )
    return salted_join(
        misfiled, best_candidates, profile_key, TRIPS.key, "left"
    ).select(
        *TRIPS.key,
        "filed_agreement",
        col("best.agreement").alias("best_agreement"),
        or_zero(col("best.people")).alias("best_candidates"),
        when(col("best.people") == 1, col("best.houseid")).alias("linked_houseid"),
    )
