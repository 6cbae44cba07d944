"""Near duplicates against a comparison of all pairs."""

from __future__ import annotations

import random

import pytest
import xxhash

from martkit.llm.components import connected_components
from martkit.llm.simhash import close_pairs, fingerprint, near_duplicates


def plain_fingerprint(text, size=4):
    words = []
    for piece in "".join(c.lower() if c.isascii() else c for c in text or "").replace("\n", " ").replace("\t", " ").split(" "):
        words += [piece] * bool(piece)
    shingles = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum((2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit for bit in range(64))


def plain_groups(values, linked):
    group = {v: v for v in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if linked(a, b) and group[b] < group[a]:
                    group[a], changed = group[b], True
    return group


def test_fingerprints_follow_the_majority_of_shingle_hashes():
    rng = random.Random(1)
    texts = [None, "", " \n", "One", "one two", "É é a b\tC d", " ".join(rng.choices("ab cd Ef gh".split(), k=700))]
    for text in texts:
        raw = None if text is None else text.encode()
        assert fingerprint(raw) % 2**64 == plain_fingerprint(text)


@pytest.mark.parametrize("crowded", [4096, 3])
@pytest.mark.parametrize("distance", [0, 2, 4, 6])
def test_close_pairs_join_the_same_groups_as_all_pairs(spark, crowded, distance):
    if crowded == 3 and distance == 6:
        pytest.skip("a neighbourhood of three bits is large")
    rng = random.Random(distance)
    values = set()
    for _ in range(8):
        base = rng.getrandbits(64)
        for _ in range(12):
            base ^= sum(1 << bit for bit in rng.sample(range(64), rng.choice([1, 2, 3, 4, 5])))
            values.add(base - 2**64 if base >= 2**63 else base)
    values = sorted(values)
    near = lambda a, b: ((a ^ b) & (2**64 - 1)).bit_count() <= distance
    found = close_pairs(spark.createDataFrame([(v,) for v in values + values[:3]], "fingerprint long"), distance, crowded).collect()
    assert all(near(*pair) for pair in found)
    if crowded > 100:
        assert sorted(map(tuple, found)) == sorted((a, b) for a in values for b in values if a < b and near(a, b))
    pairs = {frozenset(pair) for pair in found}
    assert plain_groups(values, lambda a, b: frozenset((a, b)) in pairs) == plain_groups(values, near)


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(8, 30)] + [(5, 5), (None, 3), (50, 7), (50, 7)]
    found = dict(map(tuple, connected_components(spark, spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {i: 100 for i in range(100, 141)} | {i: 7 for i in [*range(7, 30), 50]}


def test_near_duplicates_of_odd_rows(spark):
    text = " ".join(f"word{i % 97}x{i % 13}" for i in range(600))
    rows = [(4, text), (2, text), (9, text + " end"), (3, None), (1, ""), (8, " \n "), (5, "quite another text of some words"), (None, text)]
    docs = spark.createDataFrame([(i, t, "mine") for i, t in rows], "doc_id long, text string, fingerprint string")
    found = near_duplicates(spark, docs).collect()
    assert {(r.doc_id, r.component_id) for r in found} == {(4, 2), (2, 2), (9, 2), (3, 1), (1, 1), (8, 1), (5, 5), (None, 2)}
    assert all(int(r.fingerprint, 16) == plain_fingerprint(dict(rows)[r.doc_id]) for r in found)
    assert near_duplicates(spark, docs.limit(0)).collect() == []


def test_one_document_of_a_group_stays_with_or_without_ids(spark):
    import corpus_pipeline

    one, two = (" ".join(f"{word}{n}" for n in range(60)) for word in ("apple", "stone"))
    rows = [(None, one), (None, one.upper()), (None, one), (None, two), (7, two.upper()), (9, two)]
    long = " ".join(f"river{n}" for n in range(900))
    edits = [long.replace(f"river{n} ", "lake ") for n in range(900)]
    edited = next(text for text in edits if 0 < (fingerprint(long.encode()) ^ fingerprint(text.encode())) <= 15)
    rows += [(None, long), (8, edited)]
    kept = corpus_pipeline.one_of_each_group(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted((r.doc_id or 0, r.text.lower()) for r in kept) == [(0, one), (7, two), (8, edited)]
