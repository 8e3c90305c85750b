"""Token ids of whole texts, one word at a time.

A tokenizer that never joins characters across white space gives a text the ids of its words in a row, so every
distinct word needs encoding once per worker. ``word_bpe_49k.json`` and its like, whose normaliser and pre-tokenizer
drop white space, are of this kind.
"""

from __future__ import annotations

import json
import os
import re
from itertools import chain, islice

import numpy as np
import regex

#: Words between ASCII white space, for texts with ``SEPARATORS``.
WORD = re.compile(r"[^ \t-\r]+")
#: Control characters that Python takes for white space and the tokenizer does not.
SEPARATORS = "\x1c\x1d\x1e\x1f"
#: Words of printable Latin-1, whose lower case and letters are alike in every Unicode version; the tokenizer sees their
#: parts, and all other words as they are.
PLAIN = re.compile("[!-~\u00a1-\u00ac\u00ae-\u00ff]+")
#: Words remembered by one worker; beyond that it starts afresh.
REMEMBERED = 300_000


def read_tokenizer(path: str | None = None) -> str:
    """The tokenizer's JSON, by default ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


class _Numbers(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


def _appended(held: np.ndarray, used: int, more: np.ndarray) -> np.ndarray:
    """``held`` with ``more`` after its first ``used`` items; its room at least doubles when it runs out."""
    if used + len(more) > len(held):
        held = np.concatenate([held[:used], np.zeros(max(used, len(more)), held.dtype)])
    held[used:used + len(more)] = more
    return held


class _Table:
    """Ids of numbered words, end to end. The arrays have room to spare at their ends."""

    def __init__(self) -> None:
        self.numbers = _Numbers()
        self.n_words = self.n_ids = 0
        self.starts, self.lengths, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def add(self, lengths: np.ndarray, ids: np.ndarray) -> None:
        self.starts = _appended(self.starts, self.n_words, self.n_ids + np.cumsum(lengths) - lengths)
        self.lengths = _appended(self.lengths, self.n_words, lengths)
        self.ids = _appended(self.ids, self.n_ids, ids)
        self.n_words += len(lengths)
        self.n_ids += len(ids)

    def take(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of these words in a row, and where each word's ids begin (one more at the end)."""
        lengths = self.lengths[numbers]
        stops = np.concatenate([[0], np.cumsum(lengths)])
        return self.ids[np.repeat(self.starts[numbers] - stops[:-1], lengths) + np.arange(stops[-1])], stops


class WordEncoder:
    """Encodes texts through two tables: words as written, and the plain parts that many of them share."""

    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer)
        # parts are known for tokenizers that lower-case and then split by this pattern; others see whole words
        split = (json.loads(tokenizer).get("pre_tokenizer") or {}).get("pretokenizers", [{}])[0].get("pattern", {}).get("Regex")
        self._split = regex.compile(split) if split and '"Lowercase"' in tokenizer else None
        self._forget()

    def _forget(self) -> None:
        self._known, self._parts = _Table(), _Table()

    def _encode_parts(self, parts: list[str]) -> None:
        for first in range(0, len(parts), 2000):
            some = parts[first:first + 2000]
            found = self._tokenizer.encode(" ".join(some), add_special_tokens=False)
            begins = np.cumsum([0] + [len(w) + 1 for w in some[:-1]])
            at = np.fromiter((a for a, _ in found.offsets), np.int64, len(found.ids))
            self._parts.add(np.bincount(np.searchsorted(begins, at, side="right") - 1, minlength=len(some)), np.array(found.ids, np.uint32))

    def _learn(self, words: list[str]) -> None:
        split = self._split
        parts = [split.findall(w.lower()) if split and PLAIN.fullmatch(w) and "<|" not in w else [w] for w in words]
        before = len(self._parts.numbers)
        numbers = np.fromiter(map(self._parts.numbers.__getitem__, chain.from_iterable(parts)), np.int64)
        if len(self._parts.numbers) > before:
            self._encode_parts(list(islice(self._parts.numbers, before, None)))
        ids, stops = self._parts.take(numbers)
        ends = stops[np.cumsum([0] + [len(p) for p in parts])]
        self._known.add(np.diff(ends), ids)

    def _words(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        if len(self._known.numbers) > REMEMBERED:
            self._forget()
        words = [WORD.findall(t) if any(s in t for s in SEPARATORS) else t.split() for t in texts]
        ends = np.cumsum([0] + [len(w) for w in words])
        known = self._known.numbers
        before = len(known)
        numbers = np.fromiter(map(known.__getitem__, chain.from_iterable(words)), np.int64, ends[-1])
        if len(known) > before:
            self._learn(list(islice(known, before, None)))
        return numbers, ends

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        numbers, ends = self._words(texts)
        ids, stops = self._known.take(numbers)
        return np.split(ids, stops[ends[1:-1]]) if texts else []

    def count(self, texts: list[str]) -> np.ndarray:
        """The number of ids of each text."""
        numbers, ends = self._words(texts)
        stops = np.concatenate([[0], np.cumsum(self._known.lengths[numbers])])
        return stops[ends[1:]] - stops[ends[:-1]]


_ENCODERS: dict[int, WordEncoder] = {}


def encoder(tokenizer: str) -> WordEncoder:
    """This worker's encoder for a tokenizer, kept from task to task."""
    key = hash(tokenizer)
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = WordEncoder(tokenizer)
    return _ENCODERS[key]
