"""The filter audit on small made-up texts, against filters applied one after another."""

import random
from itertools import permutations

import numpy as np

from landledger.llm import filter_audit
from tests.llm.test_corpus_operators import ODD


def test_positional_counts():
    rng = np.random.default_rng(3)
    for size in (0, 1, 2, 3, 5, 100, 4099):
        words = rng.integers(0, 2**32, size, np.uint32)
        assert filter_audit.positional_counts(words).tolist() == [int((words >> np.uint32(k) & np.uint32(1)).sum()) for k in range(32)]


def fails(docs):
    texts = [text or "" for _, text, _ in docs]
    tests = {"A": lambda t, i: len(t.split()) < 100,
             "B": lambda t, i: 100 * len(set(t.split())) < 80 * len(t.split()),
             "C": lambda t, i: 100 * sum("A" <= c <= "Z" for c in t) > 10 * len(t),
             "D": lambda t, i: any(c in "#$%&*|" for c in t),
             "E": lambda t, i: docs[i][0] is not None and any(
                 t == texts[j] and docs[j][0] is not None and docs[j][0] < docs[i][0] for j in range(len(docs)))}
    return [{name for name, test in tests.items() if test(t, i)} for i, t in enumerate(texts)]


def test_audit_equals_filters_applied_in_turn(spark):
    rng = random.Random(7)

    def text():
        words = [f"word{rng.randrange(rng.choice([50, 9000]))}" for _ in range(rng.choice([20, 120]))]
        return " ".join(words).upper() if rng.random() < 0.2 else " ".join(words) + rng.choice(["", " # 5%"])
    texts = [*ODD, *(text() for _ in range(40))]
    docs = [(i, rng.choice(texts), rng.choice(["en", "de", None, ""])) for i in range(150)]
    docs += [docs[0], (None, texts[-1], "en"), (999, "Long " * 30_000, "fr")]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 150, 2)] + [(0, 1, 0), (None, 1, 1)]
    good, toxic = {i for i, q, _ in labels if q == 1}, {i for i, _, t in labels if t == 1}
    got = filter_audit.audit_filters(
        spark.createDataFrame(docs, "doc_id long, text string, lang string").selectExpr("*", "1 as part", "2 as failed"),
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    found, expected, failed = {tuple(r)[:3]: tuple(r)[3:] for r in got}, {}, fails(docs)
    for part in ("en", "de", "fr", ""):
        mine = [k for k, d in enumerate(docs) if (d[2] or "") == part]
        removed_by = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = mine
            for step, name in enumerate(order, 1):
                gone = [k for k in left if name in failed[k]]
                left = [k for k in left if name not in failed[k]]
                removed_by[name] += len(gone)
                expected[part, "".join(order), step] = [
                    len(left), len(gone), sum(name in failed[k] for k in mine) - len(gone),
                    sum(failed[k] == {name} for k in mine), sum(docs[k][0] in good for k in gone if docs[k][0] is not None),
                    sum(docs[k][0] in toxic for k in gone if docs[k][0] is not None), name]
        for key in expected:
            if key[0] == part:
                expected[key][-1] = removed_by[expected[key][-1]]
    assert len(got) == len(found) == 4 * 600
    assert found == {key: tuple(counts) for key, counts in expected.items()}


def test_audit_without_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_filters(docs, labels).count() == 0
