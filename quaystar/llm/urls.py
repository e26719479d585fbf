"""Rule-based URL filtering that falls back to a classifier trained on the rules' verdicts when no rule matches.

Two character n-gram language models are built, one from the allowed URLs and one from the blocked. Each interpolates
all context lengths with Witten-Bell smoothing, so it relies on long contexts only where it has enough data. A URL's
score is its log-likelihood ratio per character, which is calibrated into a probability on held-out URLs.

Only built-in Spark functions are used. The count tables grow with the input, so they are joined, never collected.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaystar.execution import stage
from quaystar.llm.frames import pack_input_columns, unpack_with_results
from quaystar.operators.relational import aggregate, join_lookup, alias_columns, project

ALLOW, BLOCK = "allow", "block"
# The uniform base probability that a model backs off to for unseen characters.
UNSEEN_CHAR_PROBABILITY = 1 / 256
# One in this many rule-matched URLs is held out of training and used to calibrate the scores.
CALIBRATION_FOLDS = 5
_START, _END = "\x02", "\x03"
_MIN_VARIANCE = 1e-3


@dataclass(frozen=True)
class Rule:
    """A verdict for a lowercase host and all its subdomains, on paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"a rule must say {ALLOW!r} or {BLOCK!r}, not {self.verdict!r}"
            )

    @property
    def name(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lowercased. Empty if absent."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``. Empty if absent."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    url: str = "url",
    order: int = 4,
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``log_ratio`` and ``block_chance`` to every row.

    The longest matching rule applies, and block rules win ties. If no rule matches, ``rule`` is null and the URL is
    blocked if its ``block_chance`` exceeds ``threshold``. The models use up to ``order`` characters of context, and
    URLs are never truncated. Null URLs are treated as empty, and URLs are deduplicated before training. If the rules
    block nothing or allow nothing, there are not two classes to train on: ``block_chance`` is 0 and unmatched URLs are
    allowed.

    The rules are inlined into the query plan, which scales to a few hundred. Output columns replace input columns of
    the same names. Empty input gives empty output.
    """
    url_col = F.coalesce(F.col(url), F.lit(""))
    parsed = pages.select(
        pack_input_columns(),
        *alias_columns(
            {"url": url_col, "host": url_host(url_col), "path": url_path(url_col)}
        ),
    )
    with_rules = parsed.withColumns(
        {"rule": _match_longest_rule(rules), "digest": F.unhex(F.md5("url"))}
    )
    held_out = F.pmod(F.xxhash64("url"), F.lit(CALIBRATION_FOLDS)) == 0
    distinct = (
        project(with_rules, "digest", "url", verdict="rule.verdict")
        .distinct()
        .withColumn("held_out", held_out)
    )
    urls = stage(distinct, "urls").rows
    ratios = compute_log_likelihood_ratios(
        urls.where("NOT held_out"), urls, order
    ).join(urls.drop("url"), "digest")
    scored = stage(
        ratios,
        "url-scores",
        **{verdict: _verdict_score_stats(verdict) for verdict in (ALLOW, BLOCK)},
    )
    block_probability = _calibrated_block_probability(
        scored.metrics[ALLOW], scored.metrics[BLOCK]
    )
    scores = project(scored.rows, "digest", "log_ratio", chance=block_probability)
    return unpack_with_results(
        with_rules.join(scores, "digest"),
        host=F.col("host"),
        path=F.col("path"),
        rule=F.col("rule.name"),
        verdict=F.coalesce(
            "rule.verdict", F.when(F.col("chance") > threshold, BLOCK).otherwise(ALLOW)
        ),
        log_ratio=F.col("log_ratio"),
        block_chance=F.col("chance"),
    )


def compute_log_likelihood_ratios(
    examples: DataFrame, urls: DataFrame, order: int
) -> DataFrame:
    """Compute the block-to-allow log-likelihood ratio of ``url`` per ``digest`` in ``urls``, in nats per character.

    ``examples`` is the training data, with ``url`` and ``verdict``. Each distinct n-gram is scored once, then joined.
    """
    occurrences = project(urls, "digest", gram=F.explode(_char_ngrams(order)))
    ngram_scores = _rate(
        occurrences.select("gram").distinct(), _count_ngrams(examples, order), order
    )
    # Sum as decimals so that the result does not depend on row order.
    mean = F.sum(F.col("log_ratio").cast("decimal(8, 5)")).cast("double") / F.count("*")
    return aggregate(
        join_lookup(occurrences, ngram_scores, ["gram"], "inner"),
        "digest",
        log_ratio=mean,
    )


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    dotted_host = F.concat(F.lit("."), "host")
    path = F.col("path")
    matches = [
        F.when(
            dotted_host.endswith(f".{rule.host}") & path.startswith(rule.path),
            F.struct(
                F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
        )
    ]
    return F.coalesce(*matches, F.lit(None).cast("struct<name string, verdict string>"))


def _char_ngrams(order: int) -> Column:
    """Return the n-grams of ``url``: each character and the end marker, with the ``order`` preceding characters."""
    padded = F.concat(F.lit(_START * order), F.lower("url"), F.lit(_END))
    return F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{order + 1}}}))."), 1)


def _explode_ngram_suffixes(ngrams: DataFrame, order: int) -> DataFrame:
    """Explode each n-gram into one row per suffix (``ending``), with the ``context`` before its last character."""
    with_depth = ngrams.withColumn(
        "depth", F.explode(F.sequence(F.lit(0), F.lit(order)))
    )
    return with_depth.selectExpr(
        "*",
        "right(gram, depth + 1) AS ending",
        "left(right(gram, depth + 1), depth) AS context",
    )


def _count_ngrams(examples: DataFrame, order: int) -> DataFrame:
    """Count the occurrences of each n-gram suffix (``ending``) per verdict."""
    occurrences = project(
        examples.where("verdict IS NOT NULL"),
        "verdict",
        gram=F.explode(_char_ngrams(order)),
    )
    counts = aggregate(
        occurrences,
        "gram",
        **{
            verdict: F.count_if(F.col("verdict") == verdict)
            for verdict in (ALLOW, BLOCK)
        },
    )
    sums = {verdict: F.sum(verdict) for verdict in (ALLOW, BLOCK)}
    return stage(
        aggregate(_explode_ngram_suffixes(counts, order), "context", "ending", **sums),
        "url-counts",
    ).rows


def _rate(ngrams: DataFrame, counts: DataFrame, order: int) -> DataFrame:
    """Compute the ``log_ratio`` of the two models' probabilities for each n-gram's last character."""
    totals = {f"{verdict}_seen": F.sum(verdict) for verdict in (ALLOW, BLOCK)}
    distinct_counts = {
        f"{verdict}_kinds": F.count_if(F.col(verdict) > 0) for verdict in (ALLOW, BLOCK)
    }
    with_context = join_lookup(
        _explode_ngram_suffixes(ngrams, order),
        aggregate(counts, "context", **totals, **distinct_counts),
        ["context"],
    )
    with_counts = with_context.join(counts.drop("context"), "ending", "left")
    levels = F.sort_array(
        F.collect_list(F.struct("depth", ALLOW, BLOCK, *totals, *distinct_counts))
    )

    def smoothed_probability(verdict: str) -> Column:
        def interpolate(lower_order: Column, level: Column) -> Column:
            n_distinct = level[f"{verdict}_kinds"]
            smoothed = (F.zeroifnull(level[verdict]) + n_distinct * lower_order) / (
                level[f"{verdict}_seen"] + n_distinct
            )
            return F.when(n_distinct > 0, smoothed).otherwise(lower_order)

        return F.aggregate("levels", F.lit(UNSEEN_CHAR_PROBABILITY), interpolate)

    by_ngram = aggregate(with_counts, "gram", levels=levels)
    return project(
        by_ngram,
        "gram",
        log_ratio=F.log(smoothed_probability(BLOCK) / smoothed_probability(ALLOW)),
    )


def _verdict_score_stats(verdict: str) -> Column:
    """Return a verdict's number of training URLs, and the count, mean and variance of its held-out scores."""
    has_verdict = F.col("verdict") == verdict
    score = F.when(has_verdict & F.col("held_out"), F.col("log_ratio"))
    return F.array(
        F.count_if(has_verdict & ~F.col("held_out")),
        F.count(score),
        F.avg(score),
        F.var_pop(score),
    )


def _calibrated_block_probability(
    allow_stats: Sequence[float], block_stats: Sequence[float]
) -> Column:
    """Return the block probability by linear discriminant analysis: normal scores per class, with a pooled variance.

    If the held-out URLs are too few to separate the classes, the raw score is used as the log-odds.
    """
    (n_train_a, n_holdout_a, mean_a, variance_a), (
        n_train_b,
        n_holdout_b,
        mean_b,
        variance_b,
    ) = (allow_stats, block_stats)
    if not n_train_a or not n_train_b:
        return F.lit(0.0)
    log_odds = F.col("log_ratio")
    if n_holdout_a and n_holdout_b and mean_b > mean_a:
        variance = max(
            (n_holdout_a * variance_a + n_holdout_b * variance_b)
            / (n_holdout_a + n_holdout_b),
            _MIN_VARIANCE,
        )
        log_odds = (log_odds - (mean_a + mean_b) / 2) * (
            (mean_b - mean_a) / variance
        ) + math.log(n_holdout_b / n_holdout_a)
    return F.round(0.5 + F.tanh(log_odds / 2) / 2, 9)
