"""Column expressions for parsing URLs and matching public suffixes."""

from __future__ import annotations

import os
from collections.abc import Collection
from pathlib import Path

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    regexp_extract,
    regexp_replace,
    substring_index,
    when,
)

from rollbook.llm.corpus import lower_ascii

# Common multi-label public suffixes, under which unrelated parties register domains. Every TLD is
# implicitly a suffix. To load the full Public Suffix List, see read_public_suffixes.
COMMON_SUFFIXES = frozenset(
    "ac.uk co.uk gov.uk org.uk com.au net.au org.au com.br com.cn co.in co.jp co.kr com.mx co.nz "
    "com.tr co.za blogspot.com github.io wordpress.com".split()
)

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_IP_ADDRESS_PATTERN = r"^(\[.*|[0-9.]+)$"


def extract_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host after the first ``://``, if any, up to ``/``, ``?`` or ``#``."""
    return lower_ascii(
        coalesce(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1), lit(""))
    )


def extract_path(url: Column | str) -> Column:
    """Extract the path without the query or fragment, or an empty string if there is no host."""
    return coalesce(regexp_extract(url, _HOST_AND_PATH_PATTERN, 2), lit(""))


def extract_hostname(host: Column | str) -> Column:
    """Strip the user info, port and trailing dot from a host."""
    return regexp_replace(substring_index(host, "@", -1), r"\.?(:[0-9]*)?$", "")


def count_suffix_labels(hostname: Column, suffixes: Collection[str]) -> Column:
    """Return the number of labels in a hostname's public suffix, or 0 for an IP address.

    ``suffixes`` holds Public Suffix List rules, including wildcard and exception rules.
    """
    exact_rules = [rule for rule in sorted(suffixes) if rule[0] not in "*!"]
    wildcard_rules = [rule[2:] for rule in sorted(suffixes) if rule[0] == "*"]
    exception_rules = [rule[1:] for rule in sorted(suffixes) if rule[0] == "!"]

    def matches_suffix(rules: list[str], num_labels: int) -> Column:
        candidates = [rule for rule in rules if rule.count(".") + 1 == num_labels]
        return substring_index(hostname, ".", -num_labels).isin(candidates)

    label_counts_desc = range(
        max((rule.count(".") + 1 for rule in suffixes), default=1), 1, -1
    )
    count = when(hostname.rlike(_IP_ADDRESS_PATTERN), 0)
    for num_labels in label_counts_desc:
        count = count.when(matches_suffix(exception_rules, num_labels), num_labels - 1)
    for num_labels in label_counts_desc:
        count = count.when(
            matches_suffix(exact_rules, num_labels)
            | matches_suffix(wildcard_rules, num_labels - 1),
            num_labels,
        )
    return count.otherwise(1)


def read_public_suffixes(path: str | os.PathLike) -> frozenset[str]:
    """Read the rules from a Public Suffix List file."""
    lines = (
        line.split() for line in Path(path).read_text(encoding="utf-8").splitlines()
    )
    return frozenset(
        tokens[0] for tokens in lines if tokens and not tokens[0].startswith("//")
    )
