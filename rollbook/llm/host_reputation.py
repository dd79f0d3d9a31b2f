"""Empirical Bayes estimation of each host's bad-page rate.

Rates follow a hierarchy of beta distributions: a host's is centred on its registered domain's, a
domain's on its suffix's, and a suffix's on the global rate. Each level's prior strength
(concentration) is estimated from the variance between siblings. Hosts with many labelled pages
stay close to their observed rate, while hosts with few are shrunk toward that of related hosts.

Counts are aggregated bottom-up and priors propagated top-down. A child's prior excludes its own
pages to avoid double counting, and a host's weight in its domain is bounded regardless of its size.
"""

from __future__ import annotations

from collections.abc import Collection
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr, lit, sqrt

from rollbook.llm.url_parts import COMMON_SUFFIXES, count_suffix_labels
from rollbook.operators.joins import attach
from rollbook.storage import materialize

# Prior strength, as a pseudo-count of pages. The default applies if no two siblings have labels.
MIN_STRENGTH = 1.0
DEFAULT_STRENGTH = 20.0
MAX_STRENGTH = 1000.0

_LEVELS = ("host", "domain", "suffix", "root")


def estimate_host_reputation(
    outcomes: DataFrame,
    confidence: float = 0.95,
    suffixes: Collection[str] = COMMON_SUFFIXES,
) -> DataFrame:
    """Estimate the posterior bad-page rate for each host.

    Args:
        outcomes: One row per page, with its ``host`` name and a ``bad`` flag (null if unlabelled).
            A null host is treated as an empty string. If no page is labelled, all rates are 0.5.
        confidence: One-sided probability that the rate is above ``low``, or likewise below ``high``.
        suffixes: Public Suffix List rules. An IP address is treated as its own domain.

    Returns:
        ``host``, ``domain`` and ``suffix``; the ``labelled`` and ``bad`` page counts; and the
        posterior mean ``rate`` with its bounds ``low`` and ``high``.
    """
    levels = [materialize(_aggregate_by_host(outcomes, suffixes), "hosts")]
    strengths = []
    for depth in range(1, len(_LEVELS)):
        strengths.append(_estimate_prior_strength(levels[-1], _LEVELS[depth]))
        weight = _evidence_weight(strengths[-1])
        weighted_sums = (
            F.sum(weight * col(name)).alias(name) for name in ("labelled", "bad")
        )
        levels.append(
            materialize(
                levels[-1].groupBy(*_LEVELS[depth:]).agg(*weighted_sums), "evidence"
            )
        )

    # Use the Jeffreys prior for the global rate.
    parents = levels.pop().withColumns({"prior": lit(0.5), "strength": lit(1.0)})
    while levels:
        parents = _with_priors(
            levels.pop(), parents, _LEVELS[len(strengths)], strengths.pop()
        )

    sample_size = col("labelled") + col("strength")
    rate = (col("bad") + col("strength") * col("prior")) / sample_size
    z = NormalDist().inv_cdf(confidence)
    bounds = (
        _wilson_bound(rate, sample_size, -z).alias("low"),
        _wilson_bound(rate, sample_size, z).alias("high"),
    )
    return parents.select(*_LEVELS[:-1], "labelled", "bad", rate.alias("rate"), *bounds)


def _aggregate_by_host(outcomes: DataFrame, suffixes: Collection[str]) -> DataFrame:
    host_counts = outcomes.groupBy(coalesce("host", lit("")).alias("host")).agg(
        count("bad").alias("labelled"), count_if("bad").alias("bad")
    )
    return host_counts.withColumn(
        "labels", count_suffix_labels(col("host"), suffixes)
    ).selectExpr(
        "host",
        "if(labels = 0, host, substring_index(host, '.', -labels - 1)) AS domain",
        "substring_index(host, '.', -labels) AS suffix",
        "0 AS root",
        "labelled",
        "bad",
    )


def _estimate_prior_strength(children: DataFrame, parent_key: str) -> float:
    """Estimate the beta-binomial prior strength from sibling variance by the method of moments.

    Given an intraclass correlation r = 1 / (strength + 1) between a child's pages, the expected sum
    of squares between a parent's m children is variance * (m - 1 + r * leverage).
    """
    sibling_stats = (
        children.filter("labelled > 0")
        .groupBy(parent_key)
        .agg(
            expr("count(*) - 1 AS freedom"),
            expr("sum(labelled) AS n"),
            expr("sum(bad) / sum(labelled) AS rate"),
            expr("sum(bad * (bad / labelled)) AS squares"),
            expr("sum(pow(labelled, 2)) / sum(labelled) AS typical"),
        )
    )
    variance = "rate * (1 - rate) * n / (n - 1)"
    overdispersion, leverage = (
        sibling_stats.filter("freedom > 0")
        .selectExpr(
            f"sum(squares - n * rate * rate - {variance} * freedom)",
            f"sum({variance} * (n - typical - freedom))",
        )
        .first()
    )
    if not leverage or leverage < 1e-9:
        return DEFAULT_STRENGTH
    correlation = max(overdispersion / leverage, 1 / (MAX_STRENGTH + 1))
    return max(1 / correlation - 1, MIN_STRENGTH)


def _evidence_weight(strength: float) -> Column:
    """Return a child's per-page weight in its parent's counts, discounted for correlation."""
    return (strength + 1) / (strength + col("labelled"))


def _with_priors(
    children: DataFrame, parents: DataFrame, key: str, strength: float
) -> DataFrame:
    """Add each child's leave-one-out ``prior`` and a ``strength`` adjusted for its uncertainty."""
    parent_totals = parents.select(
        key,
        (col("labelled") + col("strength")).alias("family_size"),
        (col("bad") + col("strength") * col("prior")).alias("family_bad"),
    )
    sibling_total = col("family_size") - _evidence_weight(strength) * col("labelled")
    sibling_bad = col("family_bad") - _evidence_weight(strength) * col("bad")
    return attach(children, parent_totals, [key]).select(
        *children.columns,
        (sibling_bad / sibling_total).alias("prior"),
        (strength * sibling_total / (strength + sibling_total + 1)).alias("strength"),
    )


def _wilson_bound(rate: Column, sample_size: Column, z: float) -> Column:
    """Approximate a beta quantile by the Wilson score bound for this mean and sample size."""
    spread = sqrt(sample_size * rate * (1 - rate) + z * z / 4)
    return (sample_size * rate + z * z / 2 + z * spread) / (sample_size + z * z)
