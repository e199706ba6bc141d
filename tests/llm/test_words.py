"""Vectorised words against plain splitting."""

import re

import numpy as np
import pyarrow as pa

from recordflow.llm.words import sequence_hashes, within_texts, word_slices

TEXTS = ["a b", None, "", " \t x y  Straße\x0bz ", "b", "a", "w" * 5000, "w" * 4999 + "v", "A b a B",
         "long-word-of-many-bytes long-word-of-many-byteS", "\x1c \x00"]


def test_words_and_hashes_match_plain_splitting():
    for size in (1, 40, 1 << 20):
        found, hashes = [], []
        for _, _, words in word_slices(pa.chunked_array([TEXTS[:4], TEXTS[4:]]), size=size):
            own = words.hashes()
            for a, b in zip(words.first, words.first[1:]):
                found.append([bytes(words.data[s:e]).decode() for s, e in zip(words.starts[a:b], words.ends[a:b])])
                hashes += zip(found[-1], own[a:b].tolist())
        assert found == [re.findall(r"[^\x20\x09-\x0D]+", text or "") for text in TEXTS]
        assert len({word for word, _ in hashes}) == len(set(hashes)) == len({value for _, value in hashes})


def test_case_folding_heads_and_sequences():
    (_, _, words), = word_slices(pa.array(["Ab aB ab", "ab ab", "abc abd"]))
    folded = words.hashes(fold_case=True)
    assert len(set(folded[:5].tolist())) == 1 and len(set(words.hashes().tolist())) == 5
    assert len(set(words.hashes(fold_case=True, head=2).tolist())) == 1
    pairs = sequence_hashes(folded, 2)
    assert pairs[0] == pairs[1] == pairs[3] != pairs[5]
    assert np.flatnonzero(~within_texts(words, 2)).tolist() == [2, 4]
