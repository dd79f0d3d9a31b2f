"""Turning blocks of texts into token ids inside a task."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer, pre_tokenizers

from rollbook.llm.blocks import lengths_to_offsets, split_words

# A task stops remembering new words once they and their ids take this much memory.
MAX_REMEMBERED_BYTES = 24 << 20

_TEXTS_PER_CALL = 512
_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
# The steps of a word-level BPE: it lowers the text, drops white space and marks the ends of words.
_PRETOKENIZE_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_END = "</w>"
_WORD_LEVEL_STEPS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {"Regex": _PRETOKENIZE_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Words that NFC leaves alone, on which all Unicode versions agree, and that hold no special token.
_PLAIN_WORD_PATTERN = "^[!-;=-~À-ÿ]+$"


class Encoder:
    """A tokenizer that is loaded in the task that first uses it.

    Any tokenizer can be given whole texts. A word-level BPE is many times faster with the same
    ids: it is asked about each distinct word only once, and plain words skip its normalizer.
    """

    def __init__(self, definition: str, end_id: int) -> None:
        self.definition = definition
        self.end_id = end_id
        self.by_word = _is_word_level(json.loads(definition))
        self._tokenizer: Tokenizer | None = None
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], _TOKEN_IDS_TYPE)

    def encode(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each followed by the end token, and where each text's ids start."""
        if self._tokenizer is None:
            self._load()
        if self.by_word:
            words = split_words(texts)
            parts = self._recall(words.vocabulary).take(words.codes)
            bounds = words.bounds
        else:
            parts = _encode_in_batches(self._ask, texts)
            bounds = np.arange(len(texts) + 1)
        bounds = parts.offsets.to_numpy()[bounds]
        ids = np.insert(parts.values.to_numpy(), bounds[1:], self.end_id)
        return ids.astype("<u4", copy=False), bounds + np.arange(len(bounds))

    def _load(self) -> None:
        self._tokenizer = Tokenizer.from_str(self.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merger = Tokenizer(self._tokenizer.model)
        as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        at_spaces = pre_tokenizers.CharDelimiterSplit(
            as_bytes.pre_tokenize_str(" ")[0][0]
        )
        self._merger.pre_tokenizer = pre_tokenizers.Sequence([as_bytes, at_spaces])
        vocabulary = self._tokenizer.get_vocab()
        self._ends_piece = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_piece[
            [n for token, n in vocabulary.items() if token.endswith(_WORD_END)]
        ] = True

    def _recall(self, words: pa.Array) -> pa.Array:
        """The ids of distinct words, asking the tokenizer only about those that are new."""
        places = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        sources = np.full(len(words), -1)
        sources[places[places >= 0]] = np.flatnonzero(places >= 0)
        new = np.flatnonzero(sources < 0)
        plain = pc.match_substring_regex(
            words.take(new).view(pa.large_string()), _PLAIN_WORD_PATTERN
        )
        plain = plain.to_numpy(zero_copy_only=False)

        known, ids = self._words, self._ids
        for chosen, ask in ((new[plain], self._ask_plain), (new[~plain], self._ask)):
            asked, sources[chosen] = words.take(chosen), len(known) + np.arange(
                len(chosen)
            )
            known = pa.concat_arrays([known, asked])
            ids = pa.concat_arrays(
                [ids, _encode_in_batches(ask, asked.to_numpy(zero_copy_only=False))]
            )
        if known.nbytes + ids.nbytes <= MAX_REMEMBERED_BYTES:
            self._words, self._ids = known, ids
        return ids.take(sources)

    def _ask(self, texts: list[str]) -> pa.Array:
        encoded = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encoded], _TOKEN_IDS_TYPE)

    def _ask_plain(self, words: list[str]) -> pa.Array:
        """Split the words here and let the tokenizer only merge their pieces, all in one text."""
        pieces = [
            *map(regex.compile(_PRETOKENIZE_PATTERN).findall, map(str.lower, words))
        ]
        [encoding] = self._merger.encode_batch_fast(
            [" ".join(chain.from_iterable(pieces))]
        )
        ids = np.array(encoding.ids, np.uint32)
        piece_bounds = np.append(0, np.flatnonzero(self._ends_piece[ids]) + 1)
        return pa.ListArray.from_arrays(
            piece_bounds[lengths_to_offsets([*map(len, pieces)])], ids
        )


def _encode_in_batches(
    ask: Callable[[list[str]], pa.Array], texts: Sequence[bytes]
) -> pa.Array:
    """The ids of the texts, asked for a few at a time because the answers are bulky."""
    calls = (
        texts[at : at + _TEXTS_PER_CALL] for at in range(0, len(texts), _TEXTS_PER_CALL)
    )
    answers = [ask([text.decode(errors="replace") for text in call]) for call in calls]
    return pa.chunked_array(answers, _TOKEN_IDS_TYPE).combine_chunks()


def _is_word_level(definition: dict) -> bool:
    steps = (definition["normalizer"] or {}).get("normalizers", [])
    steps += (definition["pre_tokenizer"] or {}).get("pretokenizers", [])
    return (
        steps == _WORD_LEVEL_STEPS
        and definition["model"].get("end_of_word_suffix") == _WORD_END
        and all(
            regex.fullmatch(r"<\S+", token["content"])
            for token in definition["added_tokens"]
        )
    )
