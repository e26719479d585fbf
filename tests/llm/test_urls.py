"""All hosts and URLs are fictional test data."""

import hashlib
import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from quaystar.llm.queries import URL_RULES, URL_VERDICTS_SQL, url_verdicts
from quaystar.llm.urls import (
    ALLOW,
    BLOCK,
    UNSEEN_CHAR_PROBABILITY,
    Rule,
    classify_urls,
    compute_log_likelihood_ratios,
)
from tests.compare import assert_matches_sql
from tests.llm import corpus


def pages(spark, urls):
    return corpus.with_conflicting_columns(
        spark.createDataFrame([(None, url) for url in urls], "page_id int, url string")
    )


def witten_bell_scorer(urls: list[str], order: int):
    """Fit a character n-gram model on ``urls`` and return a scorer for a URL's mean log-probability per character."""

    def extract_ngrams(url: str) -> list[tuple[list[str], str]]:
        text = "\x02" * order + url.lower() + "\x03"
        return [
            ([text[end - depth : end] for depth in range(order + 1)], text[end])
            for end in range(order, len(text))
        ]

    counts_by_context = defaultdict(Counter)
    for contexts, character in (ngram for url in urls for ngram in extract_ngrams(url)):
        for context in contexts:
            counts_by_context[context][character] += 1

    def log_probability(contexts: list[str], character: str) -> float:
        probability = UNSEEN_CHAR_PROBABILITY
        for counts in filter(None, map(counts_by_context.get, contexts)):
            probability = (counts[character] + len(counts) * probability) / (
                counts.total() + len(counts)
            )
        return math.log(probability)

    return lambda url: sum(
        log_probability(*ngram) for ngram in extract_ngrams(url)
    ) / len(extract_ngrams(url))


def test_log_likelihood_ratios_match_reference_character_models(spark):
    allowed = ["http://news.test/a", "http://news.test/b/ä", "http://wiki.test"]
    blocked = ["http://WIN-🚢.test/$$"]
    unlisted = ["", "🚢\n🚢", "win.test/a"]
    verdicts = (
        dict.fromkeys(allowed, ALLOW)
        | dict.fromkeys(blocked, BLOCK)
        | dict.fromkeys(unlisted)
    )
    urls_df = spark.createDataFrame(
        [(url, url, verdict) for url, verdict in verdicts.items()],
        ["digest", "url", "verdict"],
    )
    allow_scorer = witten_bell_scorer(allowed, 3)
    block_scorer = witten_bell_scorer(blocked, 3)
    assert dict(
        compute_log_likelihood_ratios(urls_df, urls_df, 3).collect()
    ) == pytest.approx(
        {u: block_scorer(u) - allow_scorer(u) for u in verdicts}, abs=1e-5
    )


def test_applies_longest_matching_rule_and_classifies_edge_case_urls(spark):
    cases = {
        "https://WWW.Example.ORG/es/1?x#y": (
            "www.example.org",
            "/es/1",
            "example.org/es/",
            BLOCK,
        ),
        "http://example.org/en/12": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            BLOCK,
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", ALLOW),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", ALLOW),
        "://com/de/http://a.org/": ("com", "/de/http://a.org/", "com/de/", BLOCK),
        "http://a.org/"
        + "x\n" * 20_000: ("a.org", "/" + "x\n" * 20_000, "org/", ALLOW),
        "http://ÉA.org?to=/es/": ("Éa.org", "", None),
        "http://a.org:80/": ("a.org:80", "/", None),
        "http://telecom/de/": ("telecom", "/de/", None),
        **dict.fromkeys(["example.org/es/", "", None], ("", "", None)),
    }
    input_df = pages(spark, list(cases) * 2)
    classified_df = classify_urls(input_df.withColumn("host", F.lit(0)), URL_RULES)
    assert classified_df.columns == [
        *input_df.columns,
        "host",
        "path",
        "rule",
        "verdict",
        "log_ratio",
        "block_chance",
    ]
    rows = classified_df.collect()
    assert Counter(row.url for row in rows) == dict.fromkeys(cases, 2)
    for row in rows:
        assert (row.host, row.path, row.rule, row.verdict)[
            : len(cases[row.url])
        ] == cases[row.url]
        assert (
            row.verdict in (ALLOW, BLOCK)
            and 0 <= row.block_chance <= 1
            and row.digest == "mine"
        )


def test_models_generalize_to_unlisted_hosts(spark, spread_out):
    rng = random.Random(0)

    def make_url(is_spam: bool, tld: str) -> str:
        words = (
            ("free", "bonus", "win", "pills", "777")
            if is_spam
            else ("library", "news", "science", "city", "forum")
        )
        path = hashlib.md5(rng.randbytes(4)).hexdigest()[: rng.randint(2, 20)]
        return f"https://{'-'.join(rng.sample(words, 2))}.{tld}/{path}"

    listed = [make_url(False, "good") for _ in range(400)] + [
        make_url(True, "bad") for _ in range(80)
    ]
    unlisted = {make_url(is_spam, "test"): is_spam for is_spam in [True, False] * 100}
    classified_df = classify_urls(
        pages(spark, [*listed, *unlisted]), [Rule(ALLOW, "good"), Rule(BLOCK, "bad")]
    )
    rows = classified_df.where("rule IS NULL").collect()
    assert sum(
        (row.verdict == BLOCK) == unlisted[row.url] for row in rows
    ) >= 0.97 * len(unlisted)
    assert (
        sum((row.block_chance - unlisted[row.url]) ** 2 for row in rows) / len(rows)
        < 0.03
    )


def test_allows_unlisted_urls_when_there_are_no_blocked_examples(spark):
    classified_df = classify_urls(
        pages(spark, ["http://a.org/", "http://b.net/"]), [Rule(ALLOW, "org")]
    )
    assert (
        classified_df.select("verdict", "block_chance").collect() == [(ALLOW, 0.0)] * 2
    )
    assert classify_urls(pages(spark, []), []).collect() == []


def test_rule_verdicts_match_sql_without_python_workers(spark, sample):
    classified_df = url_verdicts(spark, sample)
    rule_verdicts_df = classified_df.selectExpr(
        "page_id", "host", "path", "rule", "IF(rule IS NULL, NULL, verdict) AS verdict"
    )
    assert_matches_sql(rule_verdicts_df, URL_VERDICTS_SQL, sample)
    assert not corpus.uses_python_workers(classified_df)
