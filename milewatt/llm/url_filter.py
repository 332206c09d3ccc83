"""Classify URLs using explicit allow/block rules and a weighted term blocklist."""

import string
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    lit,
    regexp_extract,
    size,
    struct,
    translate,
    when,
)

from milewatt.llm.frames import sanitize_text

_URL_PATTERN = r"(?s)://([^/?#]*)([^?#]*)"
_TERMS_TYPE = pa.list_(pa.string())
_HITS_TYPE = pa.struct(
    [
        ("strict_terms", _TERMS_TYPE),
        ("soft_terms", _TERMS_TYPE),
        ("soft_weight", pa.float64()),
    ]
)


@dataclass(frozen=True)
class Rule:
    """An 'allow' or 'block' ``verdict`` for URLs with the prefix ``path`` on ``host`` and its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class TermBlocklist:
    """Lowercase terms used to block URLs.

    A URL is blocked if it contains any ``strict`` term, or at least ``min_soft_terms`` distinct ``soft`` terms whose
    weights sum to at least ``min_soft_weight``.
    """

    strict: Sequence[str]
    soft: Mapping[str, float]
    min_soft_terms: int = 2
    min_soft_weight: float = 1.5


# Terms typical of adult, gambling, pharmacy spam and advertising sites. Mostly harmless terms have a weight of 0.5.
UNWANTED_SITES = TermBlocklist(
    strict=("casino", "cialis", "hentai", "porn", "porno", "viagra", "xxx"),
    soft={
        **dict.fromkeys(
            (
                "ads",
                "adult",
                "bet",
                "bets",
                "betting",
                "escort",
                "gambling",
                "jackpot",
                "nude",
            ),
            1.0,
        ),
        **dict.fromkeys(
            ("payday", "pills", "poker", "replica", "sex", "slots", "spam", "warez"),
            1.0,
        ),
        **dict.fromkeys(
            (
                "bonus",
                "cam",
                "cheap",
                "click",
                "farm",
                "free",
                "hot",
                "loans",
                "track",
                "win",
                "x",
            ),
            0.5,
        ),
    },
)


def match_terms(url: Column | str, blocklist: TermBlocklist) -> Column:
    """Return a struct of the URL's distinct ``strict_terms`` and ``soft_terms``, and the total ``soft_weight``.

    All terms are matched in one Aho-Corasick pass over the percent-decoded, lowercased URL. A match counts only if
    it is not adjacent to a letter, so 'sex' matches 'sex-4u' but not 'essex'.
    """

    def find_matches(automaton: ahocorasick.Automaton, raw_url: str) -> dict:
        text = f" {unquote(raw_url).lower()} "
        matches = automaton.iter(text) if len(automaton) else ()
        matched = {
            term
            for end, term in matches
            if not (text[end - len(term)].isalpha() or text[end + 1].isalpha())
        }
        soft_terms = sorted(matched - strict_terms)
        weight = sum(blocklist.soft[term] for term in soft_terms)
        return {
            "strict_terms": sorted(matched & strict_terms),
            "soft_terms": soft_terms,
            "soft_weight": weight,
        }

    @arrow_udf(
        "struct<strict_terms: array<string>, soft_terms: array<string>, soft_weight: double>"
    )
    def match_terms_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = ahocorasick.Automaton()
        for term in (*strict_terms, *blocklist.soft):
            automaton.add_word(term, term)
        automaton.make_automaton()
        for urls in batches:
            yield pa.array(
                [find_matches(automaton, raw_url) for raw_url in urls.to_pylist()],
                _HITS_TYPE,
            )

    strict_terms = frozenset(blocklist.strict)
    return match_terms_udf(sanitize_text(url))


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    """Return the ``name`` and ``verdict`` of the longest rule matching ``host`` and ``path``, or null if none match."""
    rule_matches = [
        when(
            concat(lit("."), "host").endswith(f".{rule.host}")
            & col("path").startswith(rule.path),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.name), rule.verdict != "block")
        )
    ]
    return coalesce(
        *rule_matches, lit(None).cast("struct<name: string, verdict: string>")
    )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    blocklist: TermBlocklist = UNWANTED_SITES,
) -> DataFrame:
    """Allow or block each page by the longest rule matching its ``url``, falling back to the blocklist.

    Block rules win ties. Every row gets a verdict, including duplicates. A URL that is null or lacks '://' has an
    empty host and path, and is classified by its terms alone. Other columns are ignored. Does not shuffle.

    Returns:
        ``page_id``, ``host``, ``path``, ``rule`` (null if none match), ``verdict`` and the fields of ``match_terms``.
    """
    url = sanitize_text("url")
    parsed_urls = pages.select(
        "page_id",
        translate(
            regexp_extract(url, _URL_PATTERN, 1),
            string.ascii_uppercase,
            string.ascii_lowercase,
        ).alias("host"),
        regexp_extract(url, _URL_PATTERN, 2).alias("path"),
        match_terms("url", blocklist).alias("hits"),
    )
    meets_min_terms = size("hits.soft_terms") >= blocklist.min_soft_terms
    meets_min_weight = col("hits.soft_weight") >= blocklist.min_soft_weight
    term_verdict = when(
        (size("hits.strict_terms") > 0) | (meets_min_terms & meets_min_weight), "block"
    ).otherwise("allow")
    rule = _match_longest_rule(rules)
    verdict = coalesce(rule["verdict"], term_verdict)
    return parsed_urls.select(
        "page_id",
        "host",
        "path",
        rule["name"].alias("rule"),
        verdict.alias("verdict"),
        "hits.*",
    )
