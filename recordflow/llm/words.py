"""Vectorised words and word-sequence hashes over Arrow text columns.

A word is a maximal run of bytes other than space and 0x09-0x0D, in UTF-8.  Texts are
handled in slices of a few megabytes, so temporary arrays stay small whatever the
partition size.  Hashes have 64 bits; equal words always hash alike on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
ODD_STEP = np.uint64(0x9E3779B97F4A7C15)
SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finaliser)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


FOLDED = np.arange(256, dtype=np.uint8)
FOLDED[ord("A"):ord("Z") + 1] += 32
LOW_BYTES = np.array([(1 << 8 * k) - 1 for k in range(9)], np.uint64)
LONG_WORD = 512


@dataclass
class Words:
    """Words of a slice of texts: text ``i`` has words ``first[i]:first[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def hashes(self, fold_case: bool = False, head: int | None = None) -> np.ndarray:
        """A 64-bit hash of each word, or of its first ``head`` bytes."""
        data = np.concatenate([FOLDED[self.data] if fold_case else self.data, np.zeros(8, np.uint8)])
        eights = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
        lengths = self.ends - self.starts
        if head is not None:
            lengths = np.minimum(lengths, head)
        total = mixed(lengths.astype(np.uint64) ^ (eights[self.starts] & LOW_BYTES[np.minimum(lengths, 8)]) * ODD_STEP)
        more, done = np.flatnonzero(lengths > 8), 8
        while len(more):
            if done >= LONG_WORD:
                for k in more:
                    rest = data[self.starts[k] + done:self.starts[k] + lengths[k]].tobytes()
                    total[k] ^= np.uint64(int.from_bytes(blake2b(rest, digest_size=8).digest(), "little"))
                break
            part = eights[self.starts[more] + done] & LOW_BYTES[np.minimum(lengths[more] - done, 8)]
            total[more] = mixed(total[more] * ODD_STEP ^ part)
            done += 8
            more = more[lengths[more] > done]
        return total

    def documents(self) -> np.ndarray:
        """For each word, the number of its text within the slice."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of the texts and each text's offset; null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
        if isinstance(texts, pa.ChunkedArray):
            texts = pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], pa.large_string())
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def find_words(data: np.ndarray, offsets: np.ndarray, spaces: np.ndarray = SPACES) -> Words:
    """Words of the texts that lie at ``offsets`` in ``data``; no word spans two texts."""
    word = np.concatenate([[False], ~spaces[data], [False]])
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(word[1:-1] & (~word[:-2] | edge[:-1]))
    ends = np.flatnonzero(word[1:-1] & (~word[2:] | edge[1:])) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


def word_slices(texts: pa.Array | pa.ChunkedArray, spaces: np.ndarray = SPACES,
                size: int = SLICE_BYTES) -> Iterator[tuple[int, int, Words]]:
    """``(first text, end text, words)`` for runs of whole texts of about ``size`` bytes."""
    data, offsets = text_bytes(texts)
    begin = 0
    while begin < len(offsets) - 1:
        end = max(begin + 1, int(np.searchsorted(offsets, offsets[begin] + size, "right")) - 1)
        part = data[offsets[begin]:offsets[end]]
        yield begin, end, find_words(part, offsets[begin:end + 1] - offsets[begin], spaces)
        begin = end


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive word hashes, by its start."""
    def joined(size: int) -> np.ndarray:
        if size == 1:
            return words
        half = joined(size // 2)
        runs = half[:len(half) - size // 2] * step[size // 2] + half[size // 2:]
        return runs if size % 2 == 0 else runs[:-1] * ODD_STEP + words[size - 1:]

    if len(words) < length:
        return np.zeros(0, np.uint64)
    step = np.cumprod(np.append(np.uint64(1), np.full(length, ODD_STEP)))
    return mixed(joined(length))


def within_texts(words: Words, length: int) -> np.ndarray:
    """Whether the run of ``length`` words at each start stays in one text."""
    count = max(0, len(words.starts) - length + 1)
    left = np.repeat(words.first[1:], np.diff(words.first))[:count] - np.arange(count)
    return left >= length
