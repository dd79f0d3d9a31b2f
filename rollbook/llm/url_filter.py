"""Allow or block pages by URL using explicit rules, with host reputation as the fallback."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, coalesce, col, lit, struct, when

from rollbook.llm.corpus import deduplicate_by_id
from rollbook.llm.host_reputation import estimate_host_reputation
from rollbook.llm.url_parts import (
    COMMON_SUFFIXES,
    extract_hostname,
    extract_host,
    extract_path,
)
from rollbook.operators.joins import salted_join
from rollbook.storage import materialize

MAX_BAD_RATE = 0.3


class Rule(NamedTuple):
    """An allow or block rule for a path prefix on a lowercase host and its subdomains."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


def classify_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[Rule] = (),
    max_bad_rate: float = MAX_BAD_RATE,
    confidence: float = 0.95,
    suffixes: Collection[str] = COMMON_SUFFIXES,
) -> DataFrame:
    """Classify each page as allowed or blocked.

    The longest matching rule applies, with ties going to the first. A page that matches no rule is
    blocked only if the posterior lower bound of its host's bad-page rate exceeds the threshold, so
    uncertain hosts are allowed. A URL that is null or has no ``://`` gets an empty host and path.
    Rows with a null id are dropped; for duplicate ids, the greatest ``url`` is kept. URLs are never
    truncated, and empty input produces empty output.

    Args:
        pages: ``page_id`` and ``url``; other columns are ignored.
        outcomes: ``page_id`` and a boolean ``bad`` label for a subset of pages. A page is bad if
            any of its labels is true; nulls are ignored.
        rules: Allow and block rules that override host reputation.
        max_bad_rate: Maximum allowed fraction of bad pages per host.
        confidence: Confidence required to conclude that a host exceeds ``max_bad_rate``.
        suffixes: Public Suffix List rules.

    Returns:
        ``page_id``, ``host``, ``path``, the matching ``rule`` as its host and path (null if none),
        the ``verdict``, and the host's ``bad_rate`` with its lower bound ``bad_rate_low``.
    """
    urls = deduplicate_by_id(pages.select("page_id", "url"), "page_id", "url")
    urls = urls.select(
        "page_id", extract_host("url").alias("host"), extract_path("url").alias("path")
    )
    urls = urls.withColumn("name", extract_hostname("host"))
    labels = outcomes.groupBy("page_id").agg(bool_or("bad").alias("bad"))
    labeled_pages = urls.join(labels, "page_id", "left").selectExpr(
        "name AS host", "bad"
    )
    reputation = estimate_host_reputation(labeled_pages, confidence, suffixes)
    reputation = reputation.selectExpr(
        "host AS name", "rate AS bad_rate", "low AS bad_rate_low"
    )

    scored_urls = salted_join(urls, materialize(reputation, "reputation"), ["name"])
    reputation_verdict = when(col("bad_rate_low") > max_bad_rate, "block").otherwise(
        "allow"
    )
    return scored_urls.withColumn("fitting", _match_longest_rule(rules)).select(
        "page_id",
        "host",
        "path",
        "fitting.rule",
        coalesce("fitting.verdict", reputation_verdict).alias("verdict"),
        "bad_rate",
        "bad_rate_low",
    )


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    matched_rule = when(
        lit(False), lit(None).cast("struct<rule: string, verdict: string>")
    )
    for verdict, host, path in sorted(
        rules, key=lambda rule: -len(rule.host + rule.path)
    ):
        host_matches = (col("host") == host) | col("host").endswith(f".{host}")
        rule = struct(lit(host + path).alias("rule"), lit(verdict).alias("verdict"))
        matched_rule = matched_rule.when(
            host_matches & col("path").startswith(path), rule
        )
    return matched_rule
