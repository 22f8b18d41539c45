"""Near-duplicates by the Jaccard similarity of word shingles, found through HyperMinHash.

The least value of each of many hash functions over a document's shingles is
kept as its number of leading zeros and the bits behind them: 16 bits for each
bucket instead of 64. Four buckets side by side form one band, and documents
that share a band become candidates. The share of equal buckets, corrected for
the ones that are equal by chance after compression, estimates the
similarity, and what may reach the limit is confirmed on the full sets.

Documents with the same set are one node. Within a band, candidates are first
compared with one member only, the one that shares its bands with most others:
among edited copies, it is most like all of them. Where a band still holds
different groups, documents are compared across them if they share one of
their rarest shingles, as all similar sets do. So a large group of copies does
not list all its pairs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landledger.llm.texts import words_of
from landledger.operators.components import components
from landledger.operators.joins import size_checked_broadcast
from landledger.session import reliable_checkpoint

SHINGLE_WORDS = 2
# Least similarity of linked documents, in percent.
SIMILARITY = 80
# 32 bands of 4 buckets: of the pairs at 80% similarity, one in 20 million shares no band.
BANDS, BAND_BUCKETS = 32, 4
BUCKETS = BANDS * BAND_BUCKETS
MANTISSA = 10
# An estimate may fall this far below the limit (over six standard deviations) before a pair is dropped unconfirmed.
SLACK = 0.25
# Shingles whose hashes are computed in one step.
STEP = 1 << 12
# Candidates that are broadcast (24 bytes each) to fetch their texts; beyond that, texts are shuffled to meet them.
BROADCAST_ROWS = 500_000
FACTORS = np.random.default_rng(12).integers(0, 2**63, BUCKETS, np.uint64) * np.uint64(2) + np.uint64(1)

SKETCH = "n_shingles long, node long, bands array<long>"


def shingle_hashes(text: str, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """Ascending 64-bit hashes of the distinct word shingles, A-Z in lower case; a shorter text is one shingle."""
    words = words_of(text)
    if not words:
        return np.empty(0, np.uint64)
    words = b" ".join(words).lower().split(b" ")  # bytes: only A-Z change
    shingles = {b" ".join(words)} if len(words) <= shingle_words else set(
        map(b" ".join, zip(*(words[k:] for k in range(shingle_words)), strict=False)))
    return np.unique(np.fromiter(map(xxhash.xxh64_intdigest, shingles), np.uint64, len(shingles)))


def compress(least: np.ndarray) -> np.ndarray:
    """Leading zeros (6 bits) and the bits behind the first one (MANTISSA) of each 64-bit value, as uint16."""
    value = least.copy()
    zeros = np.zeros(len(value), np.uint64)
    for step in (32, 16, 8, 4, 2, 1):
        small = value < np.uint64(1) << np.uint64(64 - step)
        zeros += small * np.uint64(step)
        value = np.where(small, value << np.uint64(step), value)
    behind = value << np.uint64(1) >> np.uint64(64 - MANTISSA)
    return (zeros << np.uint64(MANTISSA) | behind).astype(np.uint16)


def sketch(hashes: np.ndarray) -> np.ndarray:
    """The compressed buckets of a set, four to each of BANDS longs."""
    least = np.full(BUCKETS, 2**64 - 1, np.uint64)
    for at in range(0, len(hashes), STEP):
        np.minimum(least, (hashes[at:at + STEP] * FACTORS[:, None]).min(axis=1), out=least)
    return compress(least).view(np.int64)


def estimated_similarity(ours: np.ndarray, theirs: np.ndarray, n: np.ndarray, m: np.ndarray) -> np.ndarray:
    """Jaccard similarity from the bands of paired documents (rows) with ``n`` and ``m`` shingles.

    Two different least values look equal when they fall into one cell of the
    compressed range. With z leading zeros the cells are 2^-(z+1+MANTISSA)
    wide; integrating both densities over them gives the chance to subtract.
    """
    equal = (ours.view(np.uint16) == theirs.view(np.uint16)).mean(axis=1)
    low = 0.5 ** np.arange(1, 65)
    both = (n + m)[:, None].astype(float)
    chance = (n * m / (n + m)) * ((np.exp(-both * low) - np.exp(-2 * both * low)) * low).sum(axis=1) / 2**MANTISSA
    return (equal - chance) / (1 - chance)


def _marks(docs: DataFrame, shingle_words: int) -> DataFrame:
    """doc_id, a hash of the text, the number of shingles, a hash of the whole set (node) and the bands."""

    @F.pandas_udf(SKETCH)
    def mark(texts: pd.Series) -> pd.DataFrame:
        sets = [shingle_hashes(t or "", shingle_words) for t in texts]
        return pd.DataFrame({"n_shingles": [len(s) for s in sets],
                             "node": [xxhash.xxh3_64_intdigest(s.tobytes()) - 2**63 for s in sets],
                             "bands": [sketch(s) if len(s) else None for s in sets]})

    return docs.select("doc_id", F.xxhash64("text").alias("text_id"), mark.asNondeterministic()("text").alias("m")).select(
        "doc_id", "text_id", "m.*")


def _both(pairs: DataFrame, nodes: DataFrame, columns: list[str]) -> DataFrame:
    """``pairs`` (a, b) with structs ``ours`` and ``theirs`` of the two nodes' ``columns``."""
    for side, name in (("a", "ours"), ("b", "theirs")):
        pairs = pairs.join(nodes.select(F.col("node").alias(side), F.struct(*columns).alias(name)), side)
    return pairs


def _likely(pairs: DataFrame, nodes: DataFrame, similarity: int) -> DataFrame:
    """The ``pairs`` whose estimated similarity comes near ``similarity`` or reaches it."""

    @F.pandas_udf("double")
    def estimate(a: pd.DataFrame, b: pd.DataFrame) -> pd.Series:
        bands = [np.stack(side["bands"].to_numpy()) for side in (a, b)]
        return pd.Series(estimated_similarity(*bands, a["n_shingles"].to_numpy(), b["n_shingles"].to_numpy()))

    compared = _both(pairs, nodes, ["n_shingles", "bands"])
    return compared.where(estimate("ours", "theirs") >= similarity / 100 - SLACK).select("a", "b")


def _confirmed(pairs: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """The ``pairs`` whose full sets have at least ``similarity`` percent in common."""

    @F.pandas_udf("boolean")
    def confirm(a: pd.DataFrame, b: pd.DataFrame) -> pd.Series:
        same = []
        for own, other in zip(a["hashes"], b["hashes"], strict=True):
            union = len(np.union1d(own, other))
            same.append(100 * (len(own) + len(other) - union) >= similarity * union)
        return pd.Series(same, dtype=bool)

    return reliable_checkpoint(_both(pairs, sets, ["hashes"]).where(confirm("ours", "theirs")).select("a", "b"))


def _full_sets(docs: DataFrame, nodes: DataFrame, shingle_words: int) -> DataFrame:
    """(node, hashes): the shingle hashes of each of ``nodes``, from the texts of ``docs``."""

    @F.pandas_udf("array<long>")
    def hashes(texts: pd.Series) -> pd.Series:
        return pd.Series([shingle_hashes(t or "", shingle_words).view(np.int64) for t in texts], dtype=object)

    wanted = size_checked_broadcast(nodes.select("doc_id", "text_id", "node"), BROADCAST_ROWS)
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_id"), "text")
    return reliable_checkpoint(texts.join(wanted, ["doc_id", "text_id"]).select("node", hashes("text").alias("hashes")))


def _in_mixed_bands(members: DataFrame) -> DataFrame:
    """``members`` (band, value, a, a_root) of the bands that hold different groups."""
    mixed = (members.groupBy("band", "value").agg(F.min("a_root").alias("low"), F.max("a_root").alias("high"))
             .where("low < high").select("band", "value"))
    return members.join(mixed, ["band", "value"], "left_semi")


def _rarest_shingles(sets: DataFrame) -> DataFrame:
    """(node, rare): the shingles of each of ``sets`` as (held, hash), those that the fewest sets hold first."""
    hashes = sets.select("node", F.explode("hashes").alias("hash"))
    held = hashes.groupBy("hash").agg(F.count("*").alias("held"))
    return reliable_checkpoint(hashes.join(held, "hash").groupBy("node").agg(
        F.sort_array(F.collect_list(F.struct("held", "hash"))).alias("rare")))


def _across_groups(members: DataFrame, similarity: int) -> DataFrame:
    """Pairs (a, b) of ``members`` (a, a_root, rare) of different groups that may be similar.

    Two similar sets have so much in common that the rarest shingles of one,
    as many as it may lack in the other and one more, hold one of the other's.
    The smaller set must have a larger share in common. From the first shingle
    that both have, ``left`` of them at most are common to both.
    """
    n = F.size("rare")

    def rarest(least_common: Column) -> DataFrame:
        first = F.slice("rare", 1, n - F.ceil(least_common).cast("int") + 1)
        return (members.select("a", "a_root", n.alias("n"), F.posexplode(first).alias("at", "shingle")).where("shingle.held > 1")
                .select("a", "a_root", "n", (F.col("n") - F.col("at")).alias("left"), "shingle.hash"))

    smaller = rarest(2 * similarity * n / (100 + similarity))
    larger = rarest(similarity * n / 100).withColumnsRenamed({"a": "b", "a_root": "b_root", "n": "m", "left": "b_left"})
    enough = (100 + similarity) * F.least("left", "b_left") >= similarity * (F.col("n") + F.col("m"))
    pairs = smaller.join(larger, "hash").where(enough & F.expr("n <= m and a_root <> b_root"))
    return pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def similarity_links(docs: DataFrame, marks: DataFrame, shingle_words: int = SHINGLE_WORDS,
                     similarity: int = SIMILARITY) -> DataFrame:
    """(node, root) of all nodes of ``marks`` that are linked, as ``components`` returns them."""
    firsts = marks.where("n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("doc_id"))
    nodes = reliable_checkpoint(marks.join(firsts, ["node", "doc_id"], "left_semi").dropDuplicates(["node"]))
    banded = nodes.select("node", F.posexplode("bands").alias("band", "value"))
    shared = banded.groupBy("band", "value").agg(F.count("*").alias("n")).where("n > 1")
    banded = reliable_checkpoint(banded.join(shared, ["band", "value"]))
    met = banded.groupBy("node").agg(F.sum("n").alias("met"))
    # only candidates need more than a number
    nodes = reliable_checkpoint(nodes.join(met, "node"))
    sets = _full_sets(docs, nodes, shingle_words)

    def confirmed(pairs: DataFrame) -> DataFrame:
        return _confirmed(_likely(pairs, nodes, similarity), sets, similarity)

    members = banded.join(nodes.select("node", "met"), "node").select("band", "value", F.col("node").alias("a"), "met")
    central = members.groupBy("band", "value").agg(F.max(F.struct("met", "a")).getField("a").alias("b"))
    links = confirmed(members.join(central, ["band", "value"]).where("a <> b").select("a", "b").distinct())
    roots = components(links).select(F.col("node").alias("a"), "root")
    members = reliable_checkpoint(members.join(roots, "a", "left").select(
        "band", "value", "a", F.coalesce("root", "a").alias("a_root")))
    apart = _in_mixed_bands(members).select("a", "a_root").distinct()
    rare = _rarest_shingles(sets.join(apart.select(F.col("a").alias("node")), "node", "left_semi"))
    across = _across_groups(apart.join(rare.withColumnRenamed("node", "a"), "a"), similarity)
    return components(links.union(confirmed(across)))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, similarity: int = SIMILARITY) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) per row of ``docs`` (doc_id, text).

    Documents link when the sets of their word shingles (A-Z in lower case)
    have at least ``similarity`` percent in common; component_id is the
    smallest doc_id reachable, and only that document is kept. Texts without
    words are linked with nothing. Repeated rows each get their row; a null
    doc_id is linked with nothing and kept. Other columns are ignored.
    """
    marks = reliable_checkpoint(_marks(docs, shingle_words))
    known = marks.where("doc_id is not null")
    roots = similarity_links(docs, known, shingle_words, similarity)
    members = roots.union(roots.select("root", "root").distinct())
    firsts = known.where("n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("first"))
    groups = firsts.join(members, "node", "left").select("node", "first", F.coalesce("root", "node").alias("root"))
    lowest = groups.groupBy("root").agg(F.min("first").alias("lowest"))
    owner = groups.join(lowest, "root").select("node", "lowest")
    found = marks.join(owner, "node", "left").select("doc_id", "n_shingles", F.when(
        F.col("n_shingles") > 0, F.col("lowest")).otherwise(F.col("doc_id")).alias("component_id"))
    alone = F.col("doc_id").isNull()
    return found.select("doc_id", "n_shingles", F.when(~alone, F.col("component_id")).alias("component_id"),
                        (alone | (F.col("doc_id") == F.col("component_id"))).alias("kept"))
