"""Spelling variants equal a comparison of all words."""

import random
from collections import Counter

from recordflow.llm import spelling


def one_edit(a, b):
    """Whether some letter put in, taken out or replaced turns one word into the other."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def plain_variants(words):
    counts = {w: n for w, n in Counter(words).items() if w is not None and len(w) >= 7 and n > 1}
    forms, found = {}, set()
    for w, n in counts.items():
        near = sorted((-m, o) for o, m in counts.items() if one_edit(w, o))
        forms[w] = near[0][1] if near and -near[0][0] >= 10 * n else None
        found.add((w, n, len(near), forms[w], counts.get(forms[w])))

    def root(w):
        return root(forms[w]) if forms[w] else w

    return {(*row, root(row[0])) for row in found}


def made_up_words():
    """Invented words for the test: few letters, so many are near, and copies with an edit."""
    rng = random.Random(9)
    words = ["".join(rng.choices("abé", k=rng.randrange(6, 10))) for _ in range(150)] + ["z" * 5000, "z" * 4999, "wordone", "wordtwo"]
    many = [w for w in words for _ in range(rng.choice([1, 2, 3, 40, 500]))]
    return many + ["aaaaaaa"] * 4 + ["aaaaaaab"] * 50 + ["aaaaaacb"] * 600 + ["😀aaaaaab", "😀aaaaaab"] + [None, ""]


def test_equals_comparing_all_words(spark, monkeypatch):
    words = made_up_words()
    table = spark.createDataFrame([(w, 1) for w in words], "word string, n int")
    expected = plain_variants(words)
    assert {tuple(r) for r in spelling.group_variants(table).select("word", "n", "n_near", "form", "form_n", "root").collect()} == expected
    # Blocks cut into tiles give the same.
    monkeypatch.setattr(spelling, "TILE_WORDS", 7)
    monkeypatch.setattr(spelling, "PART_ROWS", 90)
    monkeypatch.setattr(spelling, "GRAM_ROWS", 4)
    assert {tuple(r) for r in spelling.group_variants(table).select("word", "n", "n_near", "form", "form_n", "root").collect()} == expected


def test_words_of_texts(spark):
    docs = spark.createDataFrame([(1, "Straßen-ÄRZTE, Thousand x1thousandx\nshort", 3), (2, None, 3), (3, "", 3)], "id int, text string, word int")
    found = spelling.find_words(docs)
    assert {(r.row.id, r.row.word, r.word) for r in found.collect()} == {(1, 3, "straßen"), (1, 3, "thousand"), (1, 3, "thousandx")}
    assert spelling.group_variants(found.limit(0)).collect() == []
