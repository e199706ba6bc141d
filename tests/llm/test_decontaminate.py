"""Benchmark windows in documents against a plain search."""

import random
import re

from recordflow.llm import decontaminate

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def expected(text, items, window=10):
    words, hit, names = plain(text), set(), set()
    for item, content in items:
        tokens = plain(content)
        size = min(window, len(tokens))
        for k in range(len(tokens) - size + 1 if size else 0):
            for at in range(len(words) - size + 1):
                if words[at:at + size] == tokens[k:k + size]:
                    hit |= set(range(at, at + size))
                    names |= {str(item)} if item is not None else set()
    return len(words), len(hit), sorted(names)


def test_hits_match_a_plain_search(spark):
    rng = random.Random(7)
    word = lambda: rng.choice(["a", "b", "Cé", "dd9", "Straße", "x"])
    items = [(i, " ".join(word() for _ in range(rng.choice([3, 9, 10, 11, 14])))) for i in range(30)]
    items += [(40, "Zq"), (41, "zq, RARE"), (42, None), (43, "?!"), (None, "only here"), (4, items[4][1]), (10, items[4][1])]
    rows = [(i, " ".join(word() for _ in range(rng.randrange(60))), 1, "x") for i in range(60)]
    rows += [(100 + i, f"{rows[i][1]}; {items[i][1].upper()}-{items[i + 1][1]}\n{items[i][1]}", 1, "x") for i in range(20)]
    rows += [(200, None, 1, "x"), (201, "", 1, "x"), (202, "zq rare zq only,HERE", 1, "x"), (5, "zq", 1, "x"),
             (None, "a zq", 1, "x"), (202, "zq rare zq only,HERE", 1, "x"), (203, "q " * 30000 + "rare zq", 1, "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n_hit int, item_id string")
    bench = spark.createDataFrame(items, "item_id bigint, text string")
    got = decontaminate.find_contamination(docs, bench)
    found = sorted((str(r[0]), r.n_words, r.n_hit, r["items"]) for r in got.collect())
    assert found == sorted((str(i), *expected(text, items)) for i, text, _, _ in rows)
    clean = sorted(str(i) for i, text, _, _ in rows if not expected(text, items)[1])
    kept = decontaminate.drop_contaminated(docs, bench)
    assert kept.columns == docs.columns and sorted(str(r.doc_id) for r in kept.collect()) == clean


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id bigint, text string")
    bench = spark.createDataFrame([], "item_id bigint, text string")
    assert decontaminate.find_contamination(docs, bench).select("n_words", "n_hit", "items").first() == (2, 0, [])
    assert decontaminate.find_contamination(docs.limit(0), bench).count() == 0
