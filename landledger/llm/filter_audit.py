"""What each corpus filter removes, alone and behind the others, in every order.

Five filters judge every document. Which of them a document fails decides
which of the 32 subsets of filters it survives, so a document becomes a 32-bit
word with one bit for each subset. Counting the set bits at each position over
many words gives the survivors of every subset at once. What any filter
removes at any step of any order is then a difference of two such counts, and
no document is looked at again.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landledger.session import reliable_checkpoint

FILTERS = "ABCDE"
SUBSETS = 1 << len(FILTERS)
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
SYMBOLS = b"#$%&*|"

LEAST_WORDS = 100
LEAST_DISTINCT = 80
MOST_CAPITALS = 10

# For each set of failed filters (one bit per filter), the word of subsets that hold none of them.
SURVIVED = np.array([sum(1 << subset for subset in range(SUBSETS) if not subset & failed)
                     for failed in range(SUBSETS)], np.uint32)

COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
SURVIVORS = "part string, good boolean, toxic boolean, subset int, n long"
REPORT = f"part string, filter_order string, step int, {', '.join(f'{c} long' for c in COUNTS)}"


def failed_by_content(text: str) -> int:
    """Bits of the filters A to D that a text fails.

    A: fewer than 100 words. B: under 80% of the words are distinct. C: over
    10% of the characters are capitals A-Z. D: holds any of ``#$%&*|``.
    """
    octets = text.encode("utf-8", "surrogatepass")
    words = octets.split()
    capitals = len(octets) - len(octets.translate(None, CAPITALS))
    return ((len(words) < LEAST_WORDS)
            | (100 * len(set(words)) < LEAST_DISTINCT * len(words)) << 1
            | (100 * capitals > MOST_CAPITALS * len(text)) << 2
            | (len(octets.translate(None, SYMBOLS)) < len(octets)) << 3)


def _content_flags(text: Column) -> Column:
    @F.pandas_udf("int")
    def judge(texts: pd.Series) -> pd.Series:
        return pd.Series([failed_by_content(t) for t in texts], dtype="int32")

    return judge.asNondeterministic()(text)


def positional_counts(words: np.ndarray) -> np.ndarray:
    """How many of ``words`` (uint32) have each bit set, lowest bit first.

    Carry-save addition: three words of equal weight become one of the same
    weight and one of twice that weight, for all 32 positions together.
    """
    counts, shifts, weight = np.zeros(32, np.int64), np.arange(32, dtype=np.uint32), 0
    while len(words):
        carries = []
        while len(words) > 2:
            third = len(words) // 3
            a, b, c = words[:third], words[third:2 * third], words[2 * third:3 * third]
            odd = a ^ b
            carries.append(a & b | odd & c)
            words = np.concatenate((odd ^ c, words[3 * third:]))
        counts += (words[:, None] >> shifts & np.uint32(1)).sum(axis=0, dtype=np.int64) << weight
        words, weight = np.concatenate(carries) if carries else words[:0], weight + 1
    return counts


def _survivors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Survivors of each subset per part and kind of label, for each batch of documents."""
    for batch in batches:
        words = SURVIVED[batch["failed"].to_numpy()]
        for (part, good, toxic), rows in batch.groupby(["part", "good", "toxic"], sort=False).indices.items():
            yield pd.DataFrame({"part": part, "good": bool(good), "toxic": bool(toxic), "subset": range(SUBSETS),
                                "n": positional_counts(words[rows])})


def order_report(survivors: np.ndarray, good: np.ndarray, toxic: np.ndarray) -> Iterable[tuple]:
    """(filter_order, step, counts...) for all orders, from the survivors of each subset in all and two kinds of documents."""
    whole, steps, removed_in_all = SUBSETS - 1, [], dict.fromkeys(FILTERS, 0)
    for order in permutations(FILTERS):
        before = 0
        for step, name in enumerate(order, 1):
            own = 1 << FILTERS.index(name)
            after = before | own
            removed = survivors[before] - survivors[after]
            removed_in_all[name] += removed
            steps.append(("".join(order), step, name, survivors[after], removed,
                          survivors[0] - survivors[own] - removed, survivors[whole ^ own] - survivors[whole],
                          good[before] - good[after], toxic[before] - toxic[after]))
            before = after
    return [(order, step, *counts, removed_in_all[name]) for order, step, name, *counts in steps]


def _reports(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for row in batch.itertuples():
            rows = order_report(*(np.asarray(n) for n in (row.everything, row.good, row.toxic)))
            report = pd.DataFrame(rows, columns=["filter_order", "step", *COUNTS])
            report.insert(0, "part", row.part)
            yield report


def failed_filters(docs: DataFrame, part: str) -> DataFrame:
    """(doc_id, part, failed) per row of ``docs``: the filters that each document fails, one bit each.

    E fails when a smaller doc_id has the same text (compared by 128 bits of
    hash). The first document of each text is looked up by text and doc_id
    together, so a text with very many copies is spread over all tasks.
    """
    text = F.coalesce("text", F.lit(""))
    marks = reliable_checkpoint(docs.select(
        "doc_id", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), F.xxhash64(text).alias("t1"),
        F.xxhash64(F.lit(1), text).alias("t2"), _content_flags(text).alias("content")))
    firsts = marks.groupBy("t1", "t2").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    repeats = F.col("doc_id").isNotNull() & F.col("first").isNull()
    return marks.join(firsts, ["t1", "t2", "doc_id"], "left").select(
        "doc_id", "part", F.col("content").bitwiseOR(F.when(repeats, 1 << FILTERS.index("E")).otherwise(0)).alias("failed"))


def audit_filters(docs: DataFrame, labels: DataFrame, part: str = "lang") -> DataFrame:
    """Counts per part, order of the filters A to E and step, from ``docs`` (doc_id, text, ``part``).

    ``labels`` has doc_id, quality and toxic (1 or another value); of repeated
    ids, one that says 1 is enough. For each step: documents kept so far,
    removed here, redundant (fail this filter, removed earlier), unique_fails
    (fail this filter only), good_lost and toxic_lost (removed here with that
    label) and shapley (removed by this filter, summed over all orders).

    Null texts count as empty, a null part as the empty one. Repeated rows
    count each and are no copies of each other; a null doc_id has no smaller
    one. Other columns are ignored. Without documents there are no rows.
    """
    label = labels.where("doc_id is not null").groupBy("doc_id").agg(
        F.coalesce(F.max(F.col("quality") == 1), F.lit(False)).alias("good"),
        F.coalesce(F.max(F.col("toxic") == 1), F.lit(False)).alias("toxic"))
    judged = failed_filters(docs, part).join(label, "doc_id", "left").select(
        "part", "failed", *[F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")])
    survivors = (judged.mapInPandas(_survivors, SURVIVORS).groupBy("part", "subset")
                 .agg(F.sum("n").alias("everything"),
                      *[F.coalesce(F.sum(F.when(F.col(c), F.col("n"))), F.lit(0)).alias(c) for c in ("good", "toxic")]))

    def by_subset(name: str) -> Column:
        return F.transform("all", lambda row: row[name]).alias(name)

    # 32 rows per part
    listed = survivors.groupBy("part").agg(
        F.sort_array(F.collect_list(F.struct("subset", "everything", "good", "toxic"))).alias("all"))
    return listed.select("part", *map(by_subset, ("everything", "good", "toxic"))).mapInPandas(_reports, REPORT)
