"""Quality rules on repeated text, measured with a suffix array over words.

All texts of a step share one suffix array in which words of different texts
never compare equal. Sorting doubles the compared length each time and only
re-sorts suffixes that are still tied, so ordinary prose takes a few passes.
The longest common prefix of two neighbouring suffixes is a maximal repeated
run of words; the union of those runs gives the share of a text that repeats.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landledger.llm.texts import steps, words_of

SYMBOLS = re.compile(r"[#*$%&|<>]")
PROFILE = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
           "covered_words long, longest_repeat long")

MIN_WORDS = 50
# A run of at least this many words counts as a repeated passage.
PASSAGE_WORDS = 10
# Passages count among the repeated 3-word windows, of which ``base_failed`` allows half the
# words. Only far lower limits reject texts that it lets through.
MAX_COVERED = 0.1
MAX_REPEAT = 0.1


def _ranks(keys: np.ndarray) -> list[np.ndarray]:
    """Rank every suffix by its first 1, 2, 4, ... words until no two tie.

    Suffixes with equal beginnings share a rank: the place in sorted order
    where their group starts.
    """
    n = len(keys)
    places = np.arange(n, dtype=np.int64)

    def starts(first):
        return np.maximum.accumulate(np.where(first, places[:len(first)], 0))

    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    first = np.append(True, ordered[1:] != ordered[:-1])
    rank = np.empty(n, np.int64)
    rank[order] = starts(first)
    tied = order[~(first & np.append(first[1:], True))]
    levels, length = [rank], 1
    while len(tied):
        pair = rank[tied] * n + rank[tied + length]
        by = np.argsort(pair, kind="stable")
        tied, pair = tied[by], pair[by]
        group = pair // n
        first = np.append(True, pair[1:] != pair[:-1])
        old_first = np.append(True, group[1:] != group[:-1])
        rank = rank.copy()
        rank[tied] = group + starts(first) - starts(old_first)
        levels.append(rank)
        tied = tied[~(first & np.append(first[1:], True))]
        length *= 2
    return levels


def _longest_shared(levels: list[np.ndarray]) -> np.ndarray:
    """For each suffix, the words it shares with the nearest suffix in sorted order."""
    n = len(levels[0])
    suffixes = np.empty(n, np.int64)
    suffixes[levels[-1]] = np.arange(n)
    a, b = suffixes[:-1], suffixes[1:]
    near = np.flatnonzero(levels[0][a] == levels[0][b])
    a, b = a[near], b[near]
    shared = np.zeros(len(near), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        shared += (levels[k][a + shared] == levels[k][b + shared]).astype(np.int64) << k
    longest = np.zeros(n, np.int64)
    np.maximum.at(longest, a, shared)
    np.maximum.at(longest, b, shared)
    return longest


def repeated_words(texts: list[list[bytes]], min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per text: words in repeated 3-word windows, words in repeats of ``min_words``, longest repeat."""
    ids: dict[bytes, int] = {}
    sizes = np.array([len(words) + 1 for words in texts], np.int64)
    # a text ends with word 0, which no other place of that text holds
    flat = np.array([i for words in texts
                     for i in (*[ids.setdefault(w, len(ids) + 1) for w in words], 0)], np.int64)
    text_no = np.repeat(np.arange(len(texts)), sizes)
    longest = _longest_shared(_ranks(text_no * (len(ids) + 1) + flat))
    begins = np.cumsum(sizes) - sizes
    places = np.arange(len(flat))

    def covered(least):
        reach = np.maximum.accumulate(np.where(longest >= least, places + longest, 0))
        return np.add.reduceat((reach > places).astype(np.int64), begins)

    return covered(3), covered(min_words), np.maximum.reduceat(longest, begins)


def _repeated_lines(text: str) -> int:
    lines = [line for line in text.split("\n") if line.strip(" \t\n\r\x0b\x0c")]
    return len(lines) - len(set(lines))


def profile_texts(texts, min_words: int = PASSAGE_WORDS) -> pd.DataFrame:
    """One row of measures per text; null counts as empty."""
    parts = []
    for held in steps(texts):
        words = [words_of(t) for t in held]
        windows, passages, longest = repeated_words(words, min_words)
        parts.append(pd.DataFrame({
            "n_words": [len(w) for w in words],
            "word_chars": [len(t) - sum(map(t.count, " \t\n\r\x0b\x0c")) for t in held],
            "n_symbols": [len(SYMBOLS.findall(t)) for t in held],
            "n_dup_lines": [_repeated_lines(t) for t in held],
            "n_repeat_words": windows, "covered_words": passages, "longest_repeat": longest}))
    names = [field.split()[0] for field in PROFILE.split(", ")]
    return pd.concat(parts, ignore_index=True) if parts else pd.DataFrame(columns=names, dtype="int64")


def text_profile(text: Column, min_words: int = PASSAGE_WORDS) -> Column:
    """The measures of ``PROFILE`` as one struct column."""

    @F.pandas_udf(PROFILE)
    def measure(batch: pd.Series) -> pd.DataFrame:
        return profile_texts(batch, min_words)

    # the optimiser copies deterministic functions into filters and would run this one twice
    return measure.asNondeterministic()(text)


def base_failed(profile: Column, least_words: int = MIN_WORDS) -> Column:
    """Too few words, or over half of them in repeated 3-word windows."""
    words = profile["n_words"]
    return (words < least_words) | (100 * profile["n_repeat_words"] > 50 * words)


def passes(profile: Column, max_covered: float = MAX_COVERED, max_repeat: float = MAX_REPEAT) -> Column:
    """Whether a text is kept: not ``base_failed``, and repeated passages within both limits.

    ``max_covered`` limits the share of words inside repeated passages,
    ``max_repeat`` the longest repeat as a share of the words.
    """
    words = profile["n_words"]
    return (~base_failed(profile) & (profile["covered_words"] <= max_covered * words)
            & (profile["longest_repeat"] <= max_repeat * words))


def judge_repetition(docs: DataFrame) -> DataFrame:
    """Measures and verdict per row of ``docs`` (doc_id, text; other columns are ignored).

    Null and empty texts have zero words and fail. Repeated rows are judged
    one by one.
    """
    profile = F.col("profile")
    return (docs.select("doc_id", text_profile(F.col("text")).alias("profile"))
            .select("doc_id", "profile.*", base_failed(profile).alias("base_failed"),
                    passes(profile).alias("kept")))


def keep_varied(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass the rules, with the same columns."""
    judged = docs.select(F.struct("*").alias("row"), text_profile(F.col("text")).alias("profile"))
    return judged.where(passes(F.col("profile"))).select("row.*")
