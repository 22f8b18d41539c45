"""Benchmark leakage, also with other numbers, names and units.

Texts are turned into templates: numbers, capitalised words and units become
typed placeholders. Windows of five template words are hashed and joined, and
the words behind the placeholders must change consistently: one value of the
benchmark item stands for one value in an occurrence of it.

Documents are read once. A bitmap of fixed size tells which of their windows
can occur in the benchmark at all, and only those leave the scan. Items and
documents meet on the rarest windows of an item: enough of them that no
document above the required share can miss all.

Items that differ only in the values behind their placeholders have one form
and are compared once; the values found in a document tell which item it
holds. Items without a window of enough plain words are searched word for
word, and those of fewer than five words where they fill a line.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landledger.llm.texts import steps
from landledger.operators.joins import size_checked_broadcast
from landledger.session import reliable_checkpoint

WINDOW_WORDS = 5
# A window of placeholders only would fit any table of numbers.
LEAST_LITERALS = 2
MIN_SHARE = 0.8
# Share of placeholders that must follow the usual replacement of their value.
MIN_CONSISTENT = 0.6
BITMAP_BITS = 22
# Rows of fixed width up to this number are broadcast.
BROADCAST_ROWS = 200_000

LITERAL, NUMBER, NAME, UNIT = range(4)
NUMBER_WORDS = frozenset("zero one two three four five six seven eight nine ten eleven twelve twenty thirty forty fifty "
                         "hundred thousand million billion".split())
UNITS = frozenset("mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams kilogram kilograms ounce "
                  "ounces pound pounds ton tons ml l litre litres liter liters gallon gallons second seconds minute "
                  "minutes hour hours day days week weeks month months year years cent cents dollar dollars euro euros "
                  "percent degrees mph watts volts".split())
MARKS = ".,;:!?\"'`()[]{}«»“”"
WINDOWS = "array<struct<place:int,key:long,slots:array<long>>>"
ITEM_NAMES = ("windows", "form", "own_values", "verbatim", "line_words")
ITEM = f"windows {WINDOWS}, form long, own_values long, verbatim boolean, line_words int"
MATCH_NAMES = ("share", "consistent", "first_word", "end_word", "own_values")
MATCHES = "array<struct<share:double,consistent:double,first_word:int,end_word:int,own_values:long>>"
# Set apart the keys of windows that must match word for word, and of short lines.
VERBATIM, LINE = 0x5851F42D4C957F2D, "line\n"


def _hash(word: str) -> int:
    return xxhash.xxh64_intdigest(word.encode("utf-8", "surrogatepass"))


def _typed(word: str) -> tuple[int, int]:
    """Hash of a word without case and punctuation, and its type."""
    bare = word.strip(MARKS) or word
    lower = bare.lower()
    if any(map(str.isdigit, bare)) or lower in NUMBER_WORDS:
        kind = NUMBER
    elif bare[0].isupper():
        kind = NAME
    else:
        kind = UNIT if lower in UNITS else LITERAL
    return _hash(lower), kind


def _fold(codes: np.ndarray, n: int) -> np.ndarray:
    """One key for each of the first ``n`` windows of ``codes``."""
    keys = np.zeros(n, np.uint64)
    for k in range(WINDOW_WORDS):
        keys = (keys ^ codes[k:k + n]) * np.uint64(0x9E3779B97F4A7C15)
        keys ^= keys >> np.uint64(29)
    return keys


def short_lines(text: str) -> list[dict]:
    """The lines of fewer than five words as windows of their own, compared without case and punctuation."""
    found, place = [], 0
    for line in text.split("\n"):
        words = line.split()
        if 0 < len(words) < WINDOW_WORDS:
            key = _hash(LINE + " ".join((w.strip(MARKS) or w).lower() for w in words))
            found.append({"place": place, "key": int(np.uint64(key).view(np.int64)), "slots": []})
        place += len(words)
    return found


def template_windows(texts: list[str], bitmap: np.ndarray | None = None, verbatim: bool = False) -> list[list[dict]]:
    """place, key and placeholder values of each text's windows that ``bitmap`` lets through.

    With ``verbatim``, windows of too few plain words are keyed by their words as they are.
    """
    ids: dict[str, int] = {}
    words = [text.split() for text in texts]
    sizes = np.array([len(w) for w in words], np.int64)
    flat = np.array([ids.setdefault(w, len(ids)) for own in words for w in own], np.int64)
    n = len(flat) - WINDOW_WORDS + 1
    found: list[list[dict]] = [[] for _ in texts]
    if n < 1:
        return found
    table = [_typed(w) for w in ids]
    values = np.array([h for h, _ in table], np.uint64)[flat]
    kinds = np.array([k for _, k in table], np.int8)[flat]
    # a unit is one only behind a number
    kinds[(kinds == UNIT) & (np.append(LITERAL, kinds[:-1]) != NUMBER)] = LITERAL
    codes = np.where(kinds == LITERAL, values, kinds.astype(np.uint64))
    keys = _fold(codes, n)
    literals = sum((kinds[k:k + n] == LITERAL).astype(np.int8) for k in range(WINDOW_WORDS))
    text_no = np.repeat(np.arange(len(texts)), sizes)
    fits, plain = text_no[:n] == text_no[WINDOW_WORDS - 1:], literals >= LEAST_LITERALS
    if verbatim:
        keys = np.where(plain, keys, _fold(values ^ np.uint64(VERBATIM), n))
    else:
        fits &= plain
    if bitmap is not None:
        fits &= in_bitmap(bitmap, keys)
    begins = np.cumsum(sizes) - sizes
    signed, values = keys.view(np.int64), values.view(np.int64)
    for at in np.flatnonzero(fits).tolist():
        slots = values[at:at + WINDOW_WORDS][kinds[at:at + WINDOW_WORDS] != LITERAL] if plain[at] else values[:0]
        found[text_no[at]].append({"place": int(at - begins[text_no[at]]), "key": int(signed[at]), "slots": slots.tolist()})
    return found


def in_bitmap(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    at = keys & np.uint64((1 << BITMAP_BITS) - 1)
    return (bitmap[(at >> np.uint64(6)).astype(np.int64)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)


def key_bitmap(keys: DataFrame) -> np.ndarray:
    """A bit for the low bits of each ``key``. Its 512 KiB do not grow with the number of keys."""
    low = F.col("key").bitwiseAND(F.lit((1 << BITMAP_BITS) - 1))
    bit = F.expr(f"shiftleft(1L, cast(key & 63 as int))")
    rows = keys.groupBy(F.shiftright(low, 6).alias("at")).agg(F.bit_or(bit).alias("bits")).collect()
    bitmap = np.zeros(1 << (BITMAP_BITS - 6), np.int64)
    for at, bits in rows:
        bitmap[at] = bits
    return bitmap.view(np.uint64)


def windows_of(text: Column, bitmap: np.ndarray, verbatim: bool, lines: bool) -> Column:
    """The windows of each text that ``bitmap`` lets through, short ``lines`` too; null counts as empty."""

    def wanted_lines(text: str) -> list[dict]:
        own = short_lines(text)
        fits = in_bitmap(bitmap, np.array([w["key"] for w in own], np.int64).view(np.uint64))
        return [w for w, fit in zip(own, fits, strict=True) if fit]

    @F.pandas_udf(WINDOWS)
    def scan(texts: pd.Series) -> pd.Series:
        return pd.Series([own + (wanted_lines(text) if lines else []) for held in steps(texts)
                          for text, own in zip(held, template_windows(held, bitmap, verbatim), strict=True)], dtype=object)

    return scan.asNondeterministic()(text)


def _slot_values(windows: list) -> list[int]:
    """The different values behind an item's placeholders, in order."""
    return list(dict.fromkeys(v for w in windows for v in w["slots"]))


def _digest(numbers: Iterable[int]) -> int:
    return int(np.uint64(_hash(",".join(map(str, numbers)))).view(np.int64))


def read_item(text: str | None) -> tuple[list[dict], int, int, bool, int | None]:
    """What to search for one benchmark item.

    Its windows, its form (all but the values behind its placeholders), these
    values, whether only the same words can match, and the number of words
    where they have to fill a line.
    """
    words = (text or "").split()
    windows, verbatim = template_windows([" ".join(words)])[0], False
    if not windows:
        windows, verbatim = template_windows([" ".join(words)], verbatim=True)[0] or short_lines(" ".join(words)), True
    values = _slot_values(windows)
    number = {v: k for k, v in enumerate(values)}
    form = _digest(x for w in windows for x in (w["place"], w["key"], *(number[v] for v in w["slots"])))
    return windows, form, _digest(values), verbatim, len(words) if len(words) < WINDOW_WORDS else None


def _measure(hits: list[tuple], n_keys: int, values: list[int]) -> tuple[float, float, int, int, int | None]:
    """Share of the item's windows in ``hits``, share of consistent placeholders, first and last place, values.

    The digest of what stands for the item's ``values`` is None unless all were met.
    """
    replaced: dict[int, Counter] = defaultdict(Counter)
    for _, _, _, ours, theirs in hits:
        for our, their in zip(ours, theirs, strict=False):
            replaced[our][their] += 1
    total = sum(c.total() for c in replaced.values())
    usual = {our: c.most_common(1)[0] for our, c in replaced.items()}
    places = [place for _, place, *_ in hits]
    return (len({key for _, _, key, *_ in hits}) / n_keys, sum(n for _, n in usual.values()) / total if total else 1.0,
            min(places), max(places) + WINDOW_WORDS,
            _digest(usual[v][0] for v in values) if len(usual) == len(values) else None)


def _occurrences(hits: list[tuple], reach: int, least_keys: float) -> Iterator[list[tuple]]:
    """Hits that one occurrence can explain, where they have ``least_keys`` different windows.

    Within an occurrence, document place minus item place changes only by the
    words added or left out, up to ``reach``. ``hits`` are sorted by it. A
    window found several times counts where most others agree on the difference.
    """
    held: Counter = Counter()
    votes = Counter(shift for shift, *_ in hits)
    end = 0
    for start, (shift, _, key, *_) in enumerate(hits):
        if start == 0 or shift != hits[start - 1][0]:
            while end < len(hits) and hits[end][0] <= shift + reach:
                held[hits[end][2]] += 1
                end += 1
            if len(held) >= least_keys:
                best: dict[int, tuple] = {}
                for hit in hits[start:end]:
                    if hit[2] not in best or votes[hit[0]] > votes[best[hit[2]][0]]:
                        best[hit[2]] = hit
                yield list(best.values())
        held[key] -= 1
        if not held[key]:
            del held[key]


def compare(found, item, min_share: float = MIN_SHARE,
            min_consistent: float = MIN_CONSISTENT) -> list[tuple[float, float, int, int, int | None]]:
    """Where a text holds an item: share of its windows, share of consistent placeholders, places, digest of the values.

    Each occurrence of the item is measured by itself, so that variants of it
    in the same text do not blur each other; of those with the same values the
    best one counts. If none passes, all hits together may: other text may
    stand between parts of an item.
    """
    own = {w["key"]: w for w in reversed(item)}
    values = _slot_values(item)
    hits = sorted(((w["place"] - own[w["key"]]["place"], w["place"], w["key"], own[w["key"]]["slots"], w["slots"])
                   for w in found if w["key"] in own), key=lambda hit: hit[:2])
    every, reach = hits, (max(w["place"] for w in item) + WINDOW_WORDS) // 2
    best: dict[int | None, tuple] = {}
    taken: set[int] = set()

    def keep(measured: Iterable[tuple]) -> None:
        passing = [m for m in measured if m[0] >= min_share and m[1] >= min_consistent]
        for m in sorted(passing, key=lambda m: (-m[0], -m[1], m[2])):
            if taken.isdisjoint(range(m[2], m[3])):
                taken.update(range(m[2], m[3]))
                best.setdefault(m[4], m)

    for reached in (0, reach):
        keep(_measure(held, len(own), values) for held in _occurrences(hits, reached, min_share * len(own) - 1e-9))
        # what belongs to an occurrence is not part of another one
        hits = [hit for hit in hits if hit[1] not in taken]
    if not best:
        keep([_measure(every, len(own), values)])
    return list(best.values())


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_share: float = MIN_SHARE,
               min_consistent: float = MIN_CONSISTENT) -> DataFrame:
    """Documents that hold a benchmark item, one row per document, item and set of values found.

    Takes ``docs`` (doc_id, text) and ``benchmark`` (item_id, text); other
    columns are ignored. Returns doc_id, item_id, own_values, share,
    consistent, first_word and end_word. own_values tells whether the document
    has the item's own names, numbers and units. Where it has others, item_id
    is the smallest of the items that differ in nothing else, and of items
    with the same words always the smallest. Null and empty items and texts
    match nothing. Repeated rows are searched one by one.
    """

    @F.pandas_udf(ITEM)
    def read(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([read_item(t) for t in texts], columns=ITEM_NAMES)

    read_items = benchmark.select("item_id", read.asNondeterministic()("text").alias("item")).select("item_id", "item.*")
    read_items = reliable_checkpoint(read_items.where(F.size("windows") > 0))
    named = read_items.groupBy("form", "own_values").agg(F.min("item_id").alias("own_id")).withColumn("own", F.lit(True))
    items = reliable_checkpoint(read_items.groupBy(F.col("form").alias("item")).agg(
        F.first("windows").alias("windows"), F.min("item_id").alias("item_id"), F.first("verbatim").alias("verbatim"),
        F.first("line_words").alias("line_words")))
    verbatim, lines = items.agg(F.coalesce(F.bool_or("verbatim"), F.lit(False)), F.count("line_words") > 0).first()
    keys = items.select("item", F.explode(F.array_distinct("windows.key")).alias("key"))
    rare = (keys.join(keys.groupBy("key").agg(F.count("*").alias("n_items")), "key")
            .withColumn("at", F.row_number().over(Window.partitionBy("item").orderBy("n_items", "key")))
            .withColumn("n", F.count("*").over(Window.partitionBy("item"))))
    anchors = reliable_checkpoint(rare.where(F.col("at") <= F.floor(F.col("n") * (1 - min_share) + 1e-9) + 1)
                                  .select("item", "key"))
    wanted, meeting = key_bitmap(keys), key_bitmap(anchors)

    @F.pandas_udf("array<long>")
    def meeting_keys(found: pd.Series) -> pd.Series:
        return pd.Series([own[in_bitmap(meeting, own.view(np.uint64))] for own in (
            np.unique(np.asarray(keys, np.int64)) for keys in found)], dtype=object)

    hits = (docs.select("doc_id", windows_of(F.col("text"), wanted, verbatim, lines).alias("found")).where(F.size("found") > 0)
            .withColumn("row", F.monotonically_increasing_id()))
    hits = reliable_checkpoint(hits)
    pairs = (hits.select("row", F.explode(meeting_keys("found.key")).alias("key")).join(anchors, "key")
             .select("row", "item").distinct())

    @F.pandas_udf(MATCHES)
    def compared(found: pd.Series, windows: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(MATCH_NAMES, m, strict=True)) for m in compare(f, w, min_share, min_consistent)]
                          for f, w in zip(found, windows, strict=True)], dtype=object)

    leaks = (pairs.join(hits, "row").join(items, "item")
             .select("doc_id", F.col("item").alias("form"), "item_id", "line_words",
                     compared.asNondeterministic()("found", "windows").alias("match"))
             .select("doc_id", "form", "item_id", "line_words", F.inline("match")))
    return leaks.join(size_checked_broadcast(named, BROADCAST_ROWS), ["form", "own_values"], "left").select(
        "doc_id", F.when(F.col("own"), F.col("own_id")).otherwise(F.col("item_id")).alias("item_id"),
        F.coalesce("own", F.lit(False)).alias("own_values"), "share", "consistent", "first_word",
        F.least("end_word", F.col("first_word") + F.col("line_words")).alias("end_word"))


def remove_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item, same columns.

    Rows that repeat a doc_id, or lack one, stand or fall together.
    """
    leaked = find_leaks(docs, benchmark).select(F.col("doc_id").alias("__leaked_id")).distinct()
    return docs.join(leaked, docs["doc_id"].eqNullSafe(leaked["__leaked_id"]), "left_anti")
