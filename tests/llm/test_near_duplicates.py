"""HyperMinHash near-duplicates on small made-up texts, against a comparison of all pairs."""

import random

import numpy as np

from landledger.llm import hyperminhash
from tests.llm.test_corpus_operators import ODD, by_id, documents, prose


def shingles(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    return {" ".join(words[i:i + 2]) for i in range(max(len(words) - 1, 1))} if words else set()


def expected_groups(texts):
    sets, root = [shingles(t) for t in texts], list(range(len(texts)))

    def top(i):
        return i if root[i] == i else top(root[i])
    for i, own in enumerate(sets):
        for j in range(i):
            if own and sets[j] and 100 * len(own & sets[j]) >= 80 * len(own | sets[j]):
                root[max(top(i), top(j))] = min(top(i), top(j))
    return {i: top(i) for i in range(len(texts))}


def test_groups_equal_those_of_all_pairs(spark):
    rng = random.Random(5)
    texts = [*ODD, "A b", "a  B", "word " * 20_000]
    for k in range(15):
        words = prose(k, rng.choice([6, 12, 60, 300])).split()
        for _ in range(rng.choice([1, 4, 12])):  # chains of edits, so that the ends of a group are not alike
            words = [w if rng.random() > 0.04 else rng.choice("xyz") for w in words]
            texts.append(" ".join(words))
    rng.shuffle(texts)
    got = by_id(hyperminhash.near_duplicates(documents(spark, texts)))
    unnamed = got.pop(None)
    assert unnamed["kept"] and unnamed["component_id"] is None
    assert {i: r["n_shingles"] for i, r in got.items()} == {i: len(shingles(t)) for i, t in enumerate(texts)}
    assert {i: r["component_id"] for i, r in got.items()} == expected_groups(texts)
    assert all(r["kept"] == (i == r["component_id"]) for i, r in got.items())


def test_no_documents(spark):
    assert hyperminhash.near_duplicates(documents(spark, ["a"]).limit(0)).count() == 0
    assert hyperminhash.near_duplicates(documents(spark, ["", None])).where("kept").count() == 4


def test_estimate_is_close_to_the_similarity():
    rng = np.random.default_rng(6)
    for size in (20, 500, 20_000):
        found = []
        for _ in range(60):
            hashes = rng.integers(0, 2**63, size, np.uint64) * np.uint64(2)
            ours, theirs = hashes[:size * 9 // 10], hashes[size // 10:]  # 80% in common
            bands = [hyperminhash.sketch(h)[None] for h in (ours, theirs)]
            found += hyperminhash.estimated_similarity(*bands, *(np.array([len(h)]) for h in (ours, theirs))).tolist()
        assert abs(np.mean(found) - 0.8) < 0.03 and min(found) > 0.8 - hyperminhash.SLACK
    apart = [hyperminhash.sketch(rng.integers(0, 2**63, 50_000, np.uint64) * np.uint64(2))[None] for _ in range(2)]
    assert abs(hyperminhash.estimated_similarity(*apart, np.array([50_000]), np.array([50_000]))[0]) < 0.05
