"""Tests for URL filtering. The URLs are synthetic."""

from milewatt.llm import jobs, statements
from milewatt.llm.url_filter import Rule, TermBlocklist, classify_urls
from tests.llm.support import assert_matches_corpus_sql, documents


def run_url_filter(spark, urls, *filter_args):
    pages_df = documents(spark, urls).selectExpr(
        "doc_id AS page_id", "text AS url", "1 AS host", "2 AS hits", "3 AS rule"
    )
    return sorted(classify_urls(pages_df, *filter_args).collect())


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "http://WWW.Example.ORG/es/casino?x=/y": (
            "www.example.org",
            "/es/casino",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/12#a": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://casino.example.org/en/2": (
            "casino.example.org",
            "/en/2",
            "org/",
            "allow",
        ),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org?q=/es/": ("example.org", "", None, "allow"),
        "http://É.com/DE/?u=http://a.com/de/": ("É.com", "/DE/", None, "allow"),
        "example.com/de/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    assert [row[1:5] for row in run_url_filter(spark, cases, jobs.URL_RULES)] == list(
        cases.values()
    )


def test_blocks_on_one_strict_term_or_multiple_distinct_soft_terms(spark):
    cases = {
        "http://a.test/CASINO77": (["casino"], [], "block"),
        "http://a.test/%63asino": (["casino"], [], "block"),
        "http://specialist.essex.test/occasinos": ([], [], "allow"),
        "http://cheap-pills.test/": ([], ["cheap", "pills"], "block"),
        "http://pills.test/pills/pills": ([], ["pills"], "allow"),
        "http://free.test/track": ([], ["free", "track"], "allow"),
        "http://a.test/" + "ab/" * 300_000 + "xxx": (["xxx"], [], "block"),
    }
    assert [
        (row.strict_terms, row.soft_terms, row.verdict)
        for row in run_url_filter(spark, cases)
    ] == list(cases.values())


def test_tied_rules_block_and_duplicate_rows_are_preserved(spark):
    rules = [Rule("allow", "a.test", "/"), Rule("block", "test", "/xy")]
    assert [
        row.verdict
        for row in run_url_filter(
            spark, ["x://a.test/xy"] * 2, rules, TermBlocklist((), {})
        )
    ] == ["block"] * 2
    assert run_url_filter(spark, []) == []


def test_url_verdicts_job_matches_reference_sql(spark, sample):
    assert_matches_corpus_sql(
        jobs.url_verdicts(spark, sample), statements.URL_VERDICTS_SQL, sample
    )
