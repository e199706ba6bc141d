"""Near-duplicate groups against a comparison of all pairs."""

import random

import pytest
from xxhash import xxh64_intdigest

from recordflow.llm import simhash
from recordflow.llm.components import connected_components


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or [b" ".join(words)] * bool(words)
    hashes = [xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def plain_components(prints):
    label = {i: i for i, _ in prints}
    changed = True
    while changed:
        changed = False
        for i, a in prints:
            for j, b in prints:
                if (a ^ b).bit_count() <= 2 and label[i] != label[j]:
                    label[i] = label[j] = min(label[i], label[j])
                    changed = True
    return label


@pytest.fixture()
def docs(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdeÉF", k=4))
    texts = [None, "", " ", "one", "One", "two words", "é" * 3000]
    for _ in range(12):
        base = [word() for _ in range(300)]
        for _ in range(6):
            texts.append(" ".join(base))
            base = list(base)
            base[rng.randrange(300)] = word()
    return [(i, t) for i, t in enumerate(texts)]


def test_groups_match_all_pairs(spark, docs):
    df = spark.createDataFrame([(i, t, "x", 1) for i, t in docs], "doc_id bigint, text string, print string, id int")
    prints = [(i, plain_fingerprint(t)) for i, t in docs]
    label = plain_components(prints)
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.group_near_duplicates(df).collect()}
    assert found == {i: (f"{p:016x}", label[i]) for i, p in prints}
    kept = simhash.keep_one_per_group(df.union(df.limit(3)))
    assert kept.columns == df.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(label.values()))


def test_cells_and_parts_lose_no_link(spark, monkeypatch):
    rng = random.Random(2)
    prints = set()
    while len(prints) < 1200:
        value = rng.getrandbits(64)
        for _ in range(rng.choice([1, 1, 3, 40])):
            prints.add(value)
            value ^= 1 << rng.randrange(64) | 1 << rng.randrange(64)
    rows = [(p - (p >> 63 << 64),) for p in prints]
    monkeypatch.setattr(simhash, "CELL_ROWS", 40)
    monkeypatch.setattr(simhash, "PART_ROWS", 25)
    links = simhash.linked_fingerprints(spark.createDataFrame(rows, "print bigint"))
    found = {r.node: r.component for r in connected_components(links).collect()}
    label = plain_components([(p - (p >> 63 << 64), p) for p in prints])
    assert {i: found.get(i, i) for i, in rows} == label


def test_empty_and_null_ids(spark):
    empty = spark.createDataFrame([], "doc_id bigint, text string")
    assert simhash.group_near_duplicates(empty).count() == simhash.keep_one_per_group(empty).count() == 0
    odd = spark.createDataFrame([(None, "a b c d"), (None, "a b c d"), (3, None)], "doc_id bigint, text string")
    assert sorted(map(str, (r.component_id for r in simhash.group_near_duplicates(odd).collect()))) == ["3", "None", "None"]
    assert simhash.keep_one_per_group(odd).count() == 2


def test_components_of_long_paths(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(99, 98), (98, 99), (7, 7)], "a bigint, b bigint")
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert found == {i: 0 for i in range(61)} | {98: 98, 99: 98}
