"""SimHash near-duplicates found through Golay-code fuzzy hashing.

Two fingerprints link when they differ in at most two bits. A fingerprint is
cut into three segments; two differing bits leave one segment untouched and
fall on the others. The binary Golay code tolerates such errors: two 23-bit
words that differ in up to two bits always have a codeword within four bits
of both. So an exact segment together with the index of a codeword near
another segment is a hash key that linked fingerprints must share.

Fingerprints that share no key with another one are done. The rest is
verified exactly, and without comparing pairs: two fingerprints differ in at
most two bits when flipping at most one bit of each gives the same value.
"""

from __future__ import annotations

import functools
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landledger.llm.texts import words_of
from landledger.operators.components import components
from landledger.session import reliable_checkpoint

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42

# (lowest bit, bits) of the three segments
SEGMENTS = ((0, 22), (22, 21), (43, 21))
# x^11 + x^9 + x^7 + x^6 + x^5 + x + 1 generates the Golay code of length 23
GENERATOR = 0b101011100011
# Shingles whose bits are counted in one step.
STEP = 1 << 15


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64 majority bits over the hashes of all word shingles; 0 without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()  # bytes: only A-Z change
    if not words:
        return 0
    if len(words) <= shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle_words)), strict=False))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), STEP):
        octets = hashes[at:at + STEP].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def text_fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of a text column as a signed long."""

    @F.pandas_udf("long")
    def marks(batch: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in batch], dtype="int64")

    return marks.asNondeterministic()(text)


def _remainder(words: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit polynomials by the generator: 0 for codewords."""
    words = words.copy()
    for bit in range(22, 10, -1):
        words ^= np.where(words >> bit & 1, GENERATOR << (bit - 11), 0)
    return words


@functools.cache
def _errors() -> np.ndarray:
    """For each remainder, every error of up to four bits that leaves it (1 or 6), repeated to 6."""
    patterns = np.array([sum(1 << b for b in bits) for size in range(5)
                         for bits in combinations(range(23), size)], np.int64)
    found: list[list[int]] = [[] for _ in range(1 << 11)]
    for left, pattern in zip(_remainder(patterns).tolist(), patterns.tolist(), strict=True):
        found[left].append(pattern)
    return np.array([(own * 6)[:6] for own in found], np.int64)


def near_codewords(words: np.ndarray) -> np.ndarray:
    """Indices (12 bits) of the codewords within four bits of 23-bit words, six columns."""
    return (words[:, None] ^ _errors()[_remainder(words)]) >> 11


def fuzzy_keys(prints: np.ndarray) -> np.ndarray:
    """Hash keys per fingerprint, 18 columns with repeats.

    Key: number of the exact segment, its bits, and a codeword near the next segment.
    """
    parts = [(prints.view(np.uint64) >> np.uint64(low) & np.uint64((1 << bits) - 1)).astype(np.int64)
             for low, bits in SEGMENTS]
    return np.concatenate([(k << 34 | parts[k] << 12)[:, None] | near_codewords(parts[(k + 1) % 3])
                           for k in range(3)], axis=1)


@F.pandas_udf(T.ArrayType(T.LongType()))
def _keys(prints: pd.Series) -> pd.Series:
    return pd.Series([np.unique(row) for row in fuzzy_keys(prints.to_numpy(np.int64))], dtype=object)


def near_links(prints: DataFrame) -> DataFrame:
    """Links (a, b) that connect all distinct ``fp`` within two bits of each other.

    Every pair within two bits is joined by a path of such links; pairs inside
    a large group are not listed one by one.
    """
    keyed = prints.select("fp", F.explode(_keys("fp")).alias("key")).repartition("key")
    shared = keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    candidates = keyed.join(shared, "key", "left_semi").select("fp").distinct()
    flips = F.expr("concat(array(0L), transform(sequence(0, 63), k -> shiftleft(1L, k)))")
    around = (candidates.select("fp", F.explode(flips).alias("flip"))
              .select("fp", F.col("fp").bitwiseXOR(F.col("flip")).alias("near")))
    # at most 65 fingerprints lie within one bit of a value
    return (around.groupBy("near").agg(F.collect_list("fp").alias("fps")).where(F.size("fps") > 1)
            .select(F.explode("fps").alias("a"), F.array_min("fps").alias("b")).where("a <> b").distinct())


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint, component_id) per row of ``docs`` (doc_id, text).

    Texts are compared with A-Z in lower case; null and empty texts have
    fingerprint 0 and link like any other. component_id is the smallest
    doc_id reachable over links of at most two bits. Repeated rows each get
    their row. Other columns are ignored.
    """
    marks = reliable_checkpoint(docs.select("doc_id", text_fingerprint(F.col("text"), shingle_words).alias("fp")))
    firsts = marks.groupBy("fp").agg(F.min("doc_id").alias("first"))
    roots = components(near_links(firsts.select("fp"))).withColumnRenamed("node", "fp")
    members = roots.union(roots.select("root", "root").distinct())
    groups = firsts.join(members, "fp", "left").select("fp", "first", F.coalesce("root", "fp").alias("root"))
    lowest = groups.groupBy("root").agg(F.min("first").alias("component_id"))
    owner = groups.join(lowest, "root").select("fp", "component_id")
    return marks.join(owner, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with only the smallest doc_id of each group of near-duplicates, same columns.

    Rows that repeat a doc_id stand or fall together; a null doc_id is kept.
    """
    groups = near_duplicate_groups(docs, shingle_words)
    extra = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("__extra_id")).distinct()
    return docs.join(extra, docs["doc_id"] == extra["__extra_id"], "left_anti")
