"""Shared fixtures that provide folders of corpus tables."""

import pytest
from hypothesis import settings as hypothesis_settings

from tests.llm.support import edge_case_texts, random_words, write_corpus

# The first example includes import time, so a deadline would make property tests flaky.
hypothesis_settings.register_profile("untimed", deadline=None, database=None)
hypothesis_settings.load_profile("untimed")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    """Write corpus tables with nulls, duplicates, ties and edge-case texts. IDs are unique."""
    texts = edge_case_texts()
    urls = [
        None,
        "",
        "no scheme",
        "HTTP://WWW.Example.COM/en/a?b#c",
        "https://x.net/fr/\r\nA: b",
    ]
    items = [
        " ".join(random_words(1, 120)[20:40]),
        "ONE",
        "",
        None,
        "tick, tock; tick",
        "never seen",
    ]
    return write_corpus(
        tmp_path_factory.mktemp("awkward"),
        documents=[(i * 10**15 - 7, text) for i, text in enumerate(texts)],
        labels=[(i * 10**15 - 7, [0, 1, 1, None][i % 4]) for i in range(20)],
        benchmark=[(i + 8, text) for i, text in enumerate([*items, items[0]])],
        pages=[(i, urls[i % len(urls)], text) for i, text in enumerate(texts * 2)],
    )


@pytest.fixture(scope="session")
def blank(tmp_path_factory):
    """Write all corpus tables with no rows."""
    return write_corpus(tmp_path_factory.mktemp("blank"))
