"""Tests for URL rules and for host reputation against known rates. All hosts are fictional."""

import numpy as np
import pytest

from rollbook.llm import queries
from rollbook.llm.host_reputation import estimate_host_reputation
from rollbook.llm.url_filter import classify_urls
from rollbook.llm.url_parts import read_public_suffixes
from rollbook.operators.skew import GROUP_LIMIT_SETTING
from tests.llm.support import collect_by_id, make_corpus_df, read_rows, write_corpus


def run_host_reputation(spark, counts, **options):
    """Estimate host reputation from (good, bad) page counts, plus one unlabelled page per host."""
    rows = [
        (host, outcome)
        for host, (n_good, n_bad) in counts.items()
        for outcome in [False] * n_good + [True] * n_bad + [None]
    ]
    outcomes_df = spark.createDataFrame(rows, "host string, bad boolean")
    return collect_by_id(estimate_host_reputation(outcomes_df, **options), "host")


def run_url_filter(spark, urls, bad_flags=()):
    pages_df = make_corpus_df(
        spark, "pages", [(n, url, None) for n, url in enumerate(urls)]
    )
    outcomes_df = spark.createDataFrame(
        list(enumerate(bad_flags)), "page_id long, bad boolean"
    )
    rows = collect_by_id(
        classify_urls(pages_df, outcomes_df, queries.URL_RULES), "page_id"
    )
    return [rows[n] for n in range(len(urls))]


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "http://a.com/x?q=/y": ("a.com", "/x", "com/", "allow"),
        "https://B.EXAMPLE.com/en/1#top": (
            "b.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "x://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://myexample.com/en/": ("myexample.com", "/en/", "com/", "allow"),
        "ftp://net/es/a://b.com/": ("net", "/es/a://b.com/", "net/es/", "block"),
        "http://É.net/fr": ("É.net", "/fr", None, "allow"),
        "http://a.net:80/fr/": ("a.net:80", "/fr/", None, "allow"),
        "http://a.com?x": ("a.com", "", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    assert [row[1:5] for row in run_url_filter(spark, [*cases])] == [*cases.values()]


def test_blocks_only_high_confidence_bad_hosts_and_rules_override_reputation(
    spark, settings
):
    settings({GROUP_LIMIT_SETTING: "50"})
    pages = [(f"http://site{n % 20}.org/", n % 11 == 0) for n in range(400)]
    pages += [("http://spam.org/", True)] * 200 + [("http://spam.com/", True)] * 30
    pages += [("http://unlucky.org/", True), ("http://new.org/", None)]
    pages += [("http://me@SPAM.org.:8080/", None)]
    blocked = {
        row.host
        for row in run_url_filter(spark, *zip(*pages))
        if row.verdict == "block"
    }
    assert blocked == {"spam.org", "me@spam.org.:8080"}


def test_unlabelled_host_falls_back_to_domain_then_suffix_prior(spark):
    counts = {f"h{n}.d{d}.org": (19, 1) for n in range(3) for d in range(8)}
    counts |= {f"h{n}.d{d}.bad": (6, 14) for n in range(3) for d in range(8)}
    counts |= {f"h{n}.farm.org": (1, 19) for n in range(6)}
    counts |= dict.fromkeys(["x.farm.org", "x.new.bad", "x.new.org"], (0, 0))
    hosts = run_host_reputation(spark, counts)
    assert hosts["x.farm.org"].low > 0.8
    assert hosts["x.new.bad"].rate > 0.5 > 0.25 > hosts["x.new.org"].rate
    assert all(0 <= row.low < row.rate < row.high <= 1 for row in hosts.values())


def test_shrinkage_reduces_mse_and_intervals_cover_true_rates(spark):
    rng, true_rates = np.random.default_rng(0), {}
    for domain in range(100):
        domain_rate = rng.beta(3, 7)
        true_rates |= {
            f"h{n}.d{domain}.org": rng.beta(30 * domain_rate, 30 - 30 * domain_rate)
            for n in range(6)
        }
    bad_counts = {
        host: int(rng.binomial(10, rate)) for host, rate in true_rates.items()
    }
    hosts = run_host_reputation(
        spark, {host: (10 - n, n) for host, n in bad_counts.items()}
    )
    shrinkage_mse = np.mean(
        [(hosts[host].rate - rate) ** 2 for host, rate in true_rates.items()]
    )
    assert shrinkage_mse < 0.45 * np.mean(
        [(bad_counts[host] / 10 - rate) ** 2 for host, rate in true_rates.items()]
    )
    coverage = np.mean(
        [hosts[host].low < rate < hosts[host].high for host, rate in true_rates.items()]
    )
    assert coverage == pytest.approx(0.9, abs=0.05)


def test_domains_follow_the_public_suffix_rules(spark, tmp_path):
    (tmp_path / "list.dat").write_text(
        "// comment\n\nuk\nco.uk\n*.ck\n!www.ck\n", encoding="utf-8"
    )
    expected = {
        "a.b.example.org": ("example.org", "org"),
        "a.shop.co.uk": ("shop.co.uk", "co.uk"),
        "a.b.c.ck": ("b.c.ck", "c.ck"),
        "a.www.ck": ("www.ck", "ck"),
        "192.0.2.1": ("192.0.2.1", ""),
        "localhost": ("localhost", "localhost"),
    }
    suffixes = read_public_suffixes(tmp_path / "list.dat")
    hosts = run_host_reputation(
        spark, dict.fromkeys([*expected, None], (0, 0)), suffixes=suffixes
    )
    assert {host: row[1:3] for host, row in hosts.items()} == expected | {"": ("", "")}
    assert {row.rate for row in hosts.values()} == {0.5}


def test_job_blocks_host_with_low_quality_pages(spark, sample, tmp_path):
    docs = read_rows(sample, "documents")
    labels = read_rows(sample, "labels")
    texts = dict(docs)
    pages = [
        (
            doc_id,
            f"http://{'fine' if label else 'junk'}.org/",
            f"<script>a|b</script><p>{texts[doc_id]}",
        )
        for doc_id, label in labels
    ]
    corpus_dir = write_corpus(tmp_path, documents=docs, labels=labels, pages=pages)
    verdicts = {
        (row.host, row.verdict)
        for row in queries.url_verdicts(spark, corpus_dir).collect()
    }
    assert verdicts == {("fine.org", "allow"), ("junk.org", "block")}
