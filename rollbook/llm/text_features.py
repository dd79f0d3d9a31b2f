"""Language-agnostic surface features for distinguishing prose from low-quality text."""

from __future__ import annotations

import string
from collections.abc import Sequence

import numpy as np
import pyarrow.compute as pc

from rollbook.llm.blocks import WHITESPACE, hash_pairs, split_words

_BYTE_CLASSES = {
    "lower": string.ascii_lowercase.encode(),
    "upper": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "space": WHITESPACE,
    "stop": b".,;:",
    "emphasis": b"!?",
    "symbol": b"#$%&*+<=>@[\\]^_{|}~",
    "non_ascii": bytes(range(128, 256)),
}
_UNITS = ("word", "bigram", "trigram", "line")

FEATURES = (
    "bytes",
    "byte_entropy",
    *(f"{name}_share" for name in _BYTE_CLASSES),
    "words",
    "words_per_line",
    "mean_word_length",
    "short_word_share",
    "long_word_share",
    "stutter_share",
    *(f"{metric}_{unit}_share" for unit in _UNITS for metric in ("repeated", "top")),
)


def extract_text_features(texts: Sequence[bytes]) -> np.ndarray:
    """Compute one row of :data:`FEATURES` over each full text. Empty texts get all zeros."""
    features = _byte_features(texts) | _word_features(texts)
    return np.column_stack([features[name] for name in FEATURES]).astype(np.float32)


def _byte_features(texts: Sequence[bytes]) -> dict[str, np.ndarray]:
    counts = np.array(
        [np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in texts]
    )
    sizes = counts.sum(axis=1)
    frequencies = counts / np.maximum(sizes, 1)[:, None]
    entropy = -(frequencies * np.log2(np.where(counts, frequencies, 1))).sum(axis=1)
    class_shares = {
        f"{name}_share": frequencies[:, [*byte_values]].sum(axis=1)
        for name, byte_values in _BYTE_CLASSES.items()
    }
    return {"bytes": sizes, "byte_entropy": entropy, **class_shares}


def _word_features(texts: Sequence[bytes]) -> dict[str, np.ndarray]:
    words = split_words(texts, lower=True)
    lines = split_words(texts, b"\n\r")
    text_idx = words.owners()
    hashes = words.hashes()
    word_counts = np.diff(words.bounds)
    lengths = pc.binary_length(words.vocabulary).to_numpy()[words.codes]

    def mean_by_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(text_idx, values, len(texts)) / np.maximum(word_counts, 1)

    is_consecutive_repeat = (np.diff(words.codes, prepend=-1) == 0) & (
        np.diff(text_idx, prepend=-1) == 0
    )
    features = {
        "words": word_counts,
        "words_per_line": word_counts / np.maximum(np.diff(lines.bounds), 1),
        "mean_word_length": mean_by_text(lengths),
        "short_word_share": mean_by_text(lengths <= 3),
        "long_word_share": mean_by_text(lengths >= 12),
        "stutter_share": mean_by_text(is_consecutive_repeat),
    }
    features |= _repetition_features("line", lines.hashes(), lines.owners(), len(texts))
    ngrams = hashes
    for offset, unit in enumerate(_UNITS[:3]):
        ngrams = hash_pairs(ngrams[:-1], hashes[offset:]) if offset else ngrams
        in_same_text = text_idx[: len(ngrams)] == text_idx[offset:]
        features |= _repetition_features(
            unit, ngrams[in_same_text], text_idx[offset:][in_same_text], len(texts)
        )
    return features


def _repetition_features(
    unit: str, hashes: np.ndarray, text_idx: np.ndarray, num_texts: int
) -> dict:
    """Compute per-text fractions of units that repeat any earlier unit, and the most common one."""
    keys = np.sort(text_idx << 40 | (hashes >> 24).view(np.int64))
    group_starts = np.flatnonzero(np.diff(keys, prepend=-1))
    repeat_counts = np.diff(group_starts, append=len(keys)) - 1
    group_text_idx = keys[group_starts] >> 40
    max_repeats = np.zeros(num_texts, np.int64)
    np.maximum.at(max_repeats, group_text_idx, repeat_counts)
    unit_counts = np.maximum(np.bincount(text_idx, minlength=num_texts), 1)
    return {
        f"repeated_{unit}_share": np.bincount(group_text_idx, repeat_counts, num_texts)
        / unit_counts,
        f"top_{unit}_share": max_repeats / unit_counts,
    }
