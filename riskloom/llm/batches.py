"""Helpers for Arrow functions: bounded batches, whole groups from sorted partitions, rolling hashes.

Everything here works on one task's rows and keeps at most one batch (or one
group, whose size the caller bounds) in memory.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import regex

WORK_CHARS = 1_000_000
"""Characters handled at once by array code; temporaries take about 60 bytes each."""

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))


def by_size(frames: Iterable[pd.DataFrame], column: str, chars: int = WORK_CHARS) -> Iterator[pd.DataFrame]:
    """Cut Arrow batches into runs of rows holding about ``chars`` characters (at least one row each)."""
    for pdf in frames:
        sizes = pdf[column].str.len().fillna(0).to_numpy(dtype=np.int64)
        group = (np.cumsum(sizes) - sizes) // chars
        cuts = np.flatnonzero(np.diff(group)) + 1
        for a, b in zip([0, *cuts], [*cuts, len(pdf)]):
            if b > a:
                yield pdf.iloc[a:b]


def pieces_by_size(texts: Iterable[str | None], chars: int = WORK_CHARS) -> Iterator[tuple[np.ndarray, list[str]]]:
    """(row numbers, texts) runs of about ``chars`` characters; longer texts come in pieces cut at spaces.

    Null and empty texts are left out.
    """
    owners: list[int] = []
    pieces: list[str] = []
    size = 0
    for i, text in enumerate(texts):
        start = 0
        while text and start < len(text):
            end = start + chars
            if end < len(text) and (space := text.find(" ", end, end + 1000)) >= 0:
                end = space
            owners.append(i)
            pieces.append(text[start:end])
            size += len(pieces[-1])
            start = end
            if size >= chars:
                yield np.array(owners), pieces
                owners, pieces, size = [], [], 0
    if owners:
        yield np.array(owners), pieces


def groups(frames: Iterable[pd.DataFrame], keys: Sequence[str]) -> Iterator[pd.DataFrame]:
    """Whole groups of equal ``keys`` from a partition sorted by them, across batch borders."""
    held: list[pd.DataFrame] = []
    for pdf in frames:
        if pdf.empty:
            continue
        changed = np.zeros(len(pdf) - 1, dtype=bool)
        for k in keys:
            v = pdf[k].to_numpy()
            changed |= v[1:] != v[:-1]
        cuts = np.flatnonzero(changed) + 1
        parts = [pdf.iloc[a:b] for a, b in zip([0, *cuts], [*cuts, len(pdf)])]
        if held and any(held[-1][k].iloc[-1] != parts[0][k].iloc[0] for k in keys):
            yield pd.concat(held) if len(held) > 1 else held[0]
            held = []
        for part in parts[:-1]:
            yield pd.concat([*held, part]) if held else part
            held = []
        held.append(parts[-1])
    if held:
        yield pd.concat(held) if len(held) > 1 else held[0]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit hashes evenly over all bits."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class RollingHash:
    """64-bit hashes of any substrings of a text, each in constant time.

    ``codes`` are the text's code points; a substring's hash depends on its
    characters only, so equal substrings of different texts share it.
    """

    def __init__(self, text: str):
        self.codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        n = len(self.codes)
        powers = np.full(n + 1, _BASE)
        powers[0] = 1
        self._sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(mix(self.codes.astype(np.uint64) + np.uint64(1)) * np.cumprod(powers)[:n], out=self._sums[1:])
        powers[1:] = _INVERSE
        self._shift = np.cumprod(powers)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of the substrings [start, end)."""
        return mix((self._sums[ends] - self._sums[starts]) * self._shift[starts] + (ends - starts).astype(np.uint64))


_NOT_LETTERS = regex.compile(r"\P{L}+")


class Words:
    """The words (runs of letters, lower case) of several texts as arrays.

    ``owner`` is the number of the word's text. In ``hashes`` every word has one
    space on either side: ``start`` and ``end`` enclose the word alone.
    """

    def __init__(self, texts: Sequence[str]):
        cleaned = [_NOT_LETTERS.sub(" ", text.lower()) for text in texts]
        joined = " " + "  ".join(cleaned) + " "
        self.hashes = RollingHash(joined)
        self.start, self.end = word_bounds(self.hashes.codes, self.hashes.codes != ord(" "))
        text_ends = np.cumsum([len(c) + 2 for c in cleaned])
        self.owner = np.searchsorted(text_ends, self.start, side="right")


def word_bounds(codes: np.ndarray, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs where ``in_word`` (one flag per code point) holds."""
    edge = np.diff(np.concatenate(([False], in_word, [False])).astype(np.int8))
    return np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
