"""Personal data in whole texts: known formats, and what the contexts around them reveal.

E-mail addresses, IP addresses, card numbers, phone numbers and long random
keys are found by format. They seed a bootstrapped search: a lexical pattern
is the label in front of a value (``token =``, ``phone:``), or the one to
three words before or after it (``call me on _``), and patterns and values form
a graph. A pattern is trusted by the share of its values that are trusted, a
value by the best pattern that introduces it. After a few rounds, values at
trusted patterns are reported although no format matches them.

Each text is searched twice: once for seeds and the words around them, once for
the other values that stand in the same words. A pattern is given up as soon as
it has too many other values to be trusted, and the second search takes a few
texts first, so that most ordinary words are given up there and what it lists
does not outgrow the corpus. Values that come to be trusted can make up for
others in the same words, so the second search is repeated when there are any.
"""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache, partial

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landledger.llm.texts import steps
from landledger.operators.joins import size_checked_broadcast
from landledger.session import reliable_checkpoint

LOCAL = re.compile(r"[A-Za-z0-9._%+-]+")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# A number that starts inside a run of digits cannot match where the whole run did not.
IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]++)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
KEY = re.compile(r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[A-Za-z0-9_-]{32,}+")
# A label of one or two words, a separator, then a value up to white space or a quote. Groups with digits go on after a space.
LABEL = re.compile(r"(?<!\w)(\w{1,40}(?:\x20\w{1,40})?)\x20?[:=#]\x20?[\"'`]?"
                   r"((?=[^\s\"'`<>0-9]*+[0-9])[^\s\"'`<>]++(?:\x20(?=[^\s\"'`<>0-9]*+[0-9])[^\s\"'`<>:=#]++(?![:=#]))++|[^\s\"'`<>]{4,})")
WORD = re.compile(r"\S+")
DIGIT = re.compile(r"[0-9]")
OPENING, CLOSING = "\"'`([{<", "\"'`.,;:!?)]}>"
MARKS = OPENING + CLOSING
# Words around a value that make a pattern, and the characters in which they are looked for.
CONTEXT_WORDS, CONTEXT_CHARS = 3, 150
KINDS = ("email", "ip", "card", "phone")

MENTION = "kind string, start long, end long, label string, value long, known boolean"
FOUND = ("n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, "
         f"spans array<struct<kind:string,start:long,end:long>>, mentions array<struct<{MENTION.replace(' ', ':', 1)}>>, "
         "seeds array<struct<label:string,value:long>>")

ROUNDS = 3
# Values that must share a label before it can be trusted, and the share of them that must be trusted.
LEAST_VALUES = 5
TRUST = 0.8
# Words that surround more than so many other values for each seed surround ordinary words.
MOST_OTHERS = 4
# Trusted values are looked up by their remainder, so that every task can hold the table however many there are.
SLOTS = 1 << 18
# The second search takes texts in these parts of 1024, one part after the other.
PARTS = ((0, 1), (1, 16), (16, 1024))
# Values a worker remembers to tell that words are ordinary; it starts anew beyond.
MOST_REMEMBERED = 500_000
BROADCAST_ROWS = 50_000


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches of local part, @ and domain, found from each @ so that long words cost one pass."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and LOCAL.match(text, start - 1, start):
            start -= 1
        domain = DOMAIN.match(text, at) if start < at else None
        if domain:
            yield start, domain.end()
            free = domain.end()
        else:
            free = at + 1
        at = text.find("@", max(free, at + 1))


def _luhn(digits: str) -> bool:
    total = sum(int(d) for d in digits[-1::-2]) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all matches by format, by kind and start."""
    found = [("email", *span) for span in _emails(text)]
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) < 4 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        digits = _digits(m[0])
        if 13 <= len(digits) <= 19 and _luhn(digits):
            found.append(("card", *m.span()))
    for m in PHONE.finditer(text):
        if 9 <= len(_digits(m[0])) <= 15:
            found.append(("phone", *m.span()))
    return found


def _value_id(value: str) -> int:
    return int.from_bytes(hashlib.blake2b(value.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "big", signed=True)


@lru_cache(1 << 16)
def _bare(word: str) -> str:
    return word.strip(MARKS).lower() or word


def _patterns(before: list[str], after: list[str]) -> list[str]:
    """The patterns of a value between these words: up to three words on either side, ``_`` for the value."""
    return ([" ".join([*before[-k:], "_"]) for k in range(1, min(len(before), CONTEXT_WORDS) + 1)]
            + [" ".join(["_", *after[:k]]) for k in range(1, min(len(after), CONTEXT_WORDS) + 1)])


def seed_patterns(text: str, known: list[tuple[str, int, int]]) -> list[dict]:
    """The patterns around each value that was found by format."""
    found = []
    for _, start, end in known:
        before = text[max(start - CONTEXT_CHARS, 0):start].rstrip(OPENING).split()[-CONTEXT_WORDS:]
        after = text[end:end + CONTEXT_CHARS].lstrip(CLOSING).split()[:CONTEXT_WORDS]
        value = _value_id(text[start:end])
        found += [{"label": p, "value": value} for p in _patterns([*map(_bare, before)], [*map(_bare, after)])]
    return found


def is_ordinary(n_seeds, n_others, n_trusted_others, n_trusted: int, trust: float):
    """Whether words around ``n_seeds`` seeds and so many other values, trusted or not, can no longer be trusted.

    Counts may be numbers or columns. The answer stays true when more values are
    found: it holds even if all of those are among the ``n_trusted`` trusted ones.
    """
    most = MOST_OTHERS * n_seeds
    return (((n_seeds + n_trusted) / (n_seeds + n_trusted + n_others) < trust)
            | ((n_seeds + most - n_others) / (n_seeds + most) < trust)
            | (n_others + n_trusted_others > most))


def other_values(texts: list[str], patterns: dict[str, int], live: set[str], others: dict[tuple[str, bool], set[int]],
                 trusted: dict[int, int], trust: float) -> list[tuple[int, int, int, str, int, bool]]:
    """Values without a known format that stand in ``live``, some of the ``patterns`` (pattern: number of its seeds).

    Each is the place of its text in ``texts``, start, end, pattern, value and
    whether it is ``trusted`` (remainder: number of values).

    ``others`` collects the values of each pattern from call to call. A pattern
    that they prove ordinary leaves ``live``.
    """
    found = []
    n_live, n_trusted = -1, sum(trusted.values())
    for at_text, text in enumerate(texts):
        if len(live) != n_live:
            n_live = len(live)
            before = {p.split(" ")[-2] for p in live if p.endswith(" _")}
            after = {p.split(" ")[1] for p in live if p.startswith("_ ")}
        words = [_bare(w) for w in text.split()]
        places = {i + 1 for i, w in enumerate(words) if w in before} | {i - 1 for i, w in enumerate(words) if w in after}
        spans, known, last = None, [], -1
        for i in sorted(places):
            if not last < i < len(words):
                continue
            first = last = i
            if DIGIT.search(words[i]):  # a number written in groups is one value
                while first and DIGIT.search(words[first - 1]):
                    first -= 1
                while last + 1 < len(words) and DIGIT.search(words[last + 1]):
                    last += 1
            at = [p for p in _patterns(words[max(first - CONTEXT_WORDS, 0):first], words[last + 1:last + 1 + CONTEXT_WORDS])
                  if p in live]
            if not at:
                continue
            if spans is None:
                spans, known = [m.span() for m in WORD.finditer(text)], known_spans(text)
            start, end = spans[first][0], spans[last][1]
            start, end = end - len(text[start:end].lstrip(OPENING)), start + len(text[start:end].rstrip(CLOSING))
            if start >= end or any(a < end and b > start for _, a, b in known):
                continue
            value = _value_id(text[start:end])
            is_trusted = value % SLOTS in trusted
            for p in at:
                found.append((at_text, start, end, p, value, is_trusted))
                others[p, is_trusted].add(value)
                if is_ordinary(patterns[p], len(others[p, False]), len(others[p, True]), n_trusted, trust):
                    live.remove(p)
    return found


def known_spans(text: str) -> list[tuple[str, int, int]]:
    """All matches by format, long random keys among them."""
    return base_spans(text) + [("key", *m.span()) for m in KEY.finditer(text)]


def scan(text: str | None) -> dict:
    """Everything one pass over a text finds: spans by format, the words around them, and labelled values."""
    text = text or ""
    base = base_spans(text)
    keys = [("key", *m.span()) for m in KEY.finditer(text)]
    known = base + keys
    mentions = []
    for m in LABEL.finditer(text):
        start, end = m.start(2), m.start(2) + len(m[2].rstrip(".,;:!?)]}"))
        kind, start, end = next((span for span in known if span[1] < end and span[2] > start), (None, start, end))
        mentions.append({"kind": kind or "labelled", "start": start, "end": end, "label": " ".join(m[1].lower().split()),
                         "value": _value_id(text[start:end]), "known": kind is not None})
    listed = ",".join(f"{k}:{a}:{b}" for k, a, b in base)
    counts = {f"n_{k}": sum(x[0] == k for x in base) for k in KINDS}
    return counts | {"base_sha256": hashlib.sha256(listed.encode()).hexdigest(), "mentions": mentions,
                     "spans": [{"kind": k, "start": a, "end": b} for k, a, b in known], "seeds": seed_patterns(text, known)}


def trusted_labels(mentions: DataFrame, rounds: int = ROUNDS, least_values: int = LEAST_VALUES,
                   trust: float = TRUST) -> DataFrame:
    """Labels whose values can be trusted, from ``mentions`` (label, value, known).

    Scores pass between labels and values over the distinct pairs. A label
    that introduces ordinary words scores low, however often it also
    introduces an identifier.
    """
    pairs = reliable_checkpoint(mentions.groupBy("label", "value").agg(F.max(F.col("known").cast("double")).alias("seed")))
    scored = pairs.withColumn("score", F.col("seed"))
    for left in range(rounds, 0, -1):
        labels = (scored.groupBy("label").agg(F.count("*").alias("n"), F.avg("score").alias("share"))
                  .where((F.col("n") >= least_values) & (F.col("share") >= trust)))
        if left == 1:
            return labels
        values = pairs.join(labels, "label").groupBy("value").agg(F.max("share").alias("share"))
        scored = pairs.join(values, "value", "left").withColumn(
            "score", F.greatest("seed", F.coalesce("share", F.lit(0.0))))
    raise ValueError("rounds must be at least 1")


def trusted_values(pairs: DataFrame, labels: DataFrame) -> dict[int, int]:
    """Number of values without a known format that ``labels`` introduce, by remainder."""
    values = pairs.where("not known").join(labels.select("label"), "label", "left_semi").select("value").distinct()
    return {r["slot"]: r["n"] for r in values.groupBy(F.pmod("value", F.lit(SLOTS)).alias("slot"))
            .agg(F.count("*").alias("n")).collect()}  # SLOTS rows at most


def search_again(texts: DataFrame, patterns: dict[str, int], n_seeds: DataFrame, trusted: dict[int, int] | None = None,
                 trust: float = TRUST) -> tuple[DataFrame, DataFrame]:
    """Values of no known format in ``patterns``, and the patterns (label) that proved ordinary.

    ``texts`` has t1, t2 and text; ``n_seeds`` holds ``patterns`` as a table;
    ``trusted`` counts the values that are trusted so far, by remainder.
    Values of ordinary patterns are listed in part only.
    """
    trusted = trusted or {}

    def search(batches: Iterator[pd.DataFrame], patterns: dict[str, int]) -> Iterator[pd.DataFrame]:
        live, others = set(patterns), defaultdict(set)
        for batch in batches:
            batch = batch.drop_duplicates(["t1", "t2"])  # what a text holds is found for all its copies
            first = 0
            for held in steps(batch["text"]):
                if sum(map(len, others.values())) > MOST_REMEMBERED:
                    others.clear()
                found = pd.DataFrame(other_values(held, patterns, live, others, trusted, trust),
                                     columns=["at", "start", "end", "label", "value", "trusted"])
                ids = batch[["t1", "t2"]].iloc[first + found.pop("at").to_numpy("int64")].reset_index(drop=True)
                yield pd.concat([ids, found], axis=1).assign(kind="labelled", known=False)
                first += len(held)

    live, others = patterns, None
    for low, high in PARTS:
        part = texts.where(F.pmod("t1", F.lit(1024)).between(low, high - 1))
        found = part.mapInPandas(partial(search, patterns=live), f"t1 long, t2 long, {MENTION}, trusted boolean")
        found = reliable_checkpoint(found)
        others = others.unionByName(found) if others else found
        counts = others.select("label", "value", "trusted").distinct().groupBy("label").agg(
            F.count_if(~F.col("trusted")).alias("n_others"), F.count_if("trusted").alias("n_trusted"))
        ordinary = reliable_checkpoint(counts.join(n_seeds, "label").where(is_ordinary(
            F.col("n_seeds"), F.col("n_others"), F.col("n_trusted"), sum(trusted.values()), trust)).select("label"))
        dropped = {r["label"] for r in ordinary.collect()}  # some of the patterns
        live = {p: n for p, n in patterns.items() if p not in dropped}
    return others.drop("trusted"), F.broadcast(ordinary)


def find_personal_data(docs: DataFrame, rounds: int = ROUNDS, least_values: int = LEAST_VALUES,
                       trust: float = TRUST) -> DataFrame:
    """Personal data per row of ``docs`` (doc_id, text); other columns are ignored.

    Returns doc_id, the number of matches by format, their digest, all spans
    as ``kind:start:end`` (code points, end exclusive), and n_found, the spans
    that only their label or the words around them gave away. Null and empty texts have none; repeated
    rows are searched one by one.
    """

    @F.pandas_udf(FOUND)
    def search(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([scan(t) for t in texts], columns=FOUND_NAMES)

    text_id = [F.xxhash64("text").alias("t1"), F.xxhash64(F.lit(1), "text").alias("t2")]
    found = docs.select("doc_id", *text_id, search.asNondeterministic()("text").alias("found"))
    found = reliable_checkpoint(found.select("doc_id", "t1", "t2", "found.*"))
    seeds = found.select(F.inline("seeds")).distinct()
    # a pattern with fewer seeds cannot reach the share of trusted values
    patterns = {r["label"]: r["n"] for r in seeds.groupBy("label").agg(F.count("*").alias("n"))
                .where(F.col("n") >= least_values * trust).collect()}

    mentions = found.select("t1", "t2", F.inline("mentions"))
    labelled = pairs = mentions.select("label", "value", "known")
    if patterns:
        n_seeds = seeds.groupBy("label").agg(F.count("*").alias("n_seeds")).where(F.col("n_seeds") >= least_values * trust)
        # as few as the patterns that every task holds
        n_seeds = F.broadcast(reliable_checkpoint(n_seeds))
        others, trusted, searched = mentions.limit(0), {}, None
        for done in range(1, rounds + 1):
            if trusted != searched:
                others, ordinary = search_again(docs.select(*text_id, "text"), patterns, n_seeds, trusted, trust)
                others = others.join(ordinary, "label", "left_anti")
                around = seeds.join(n_seeds, "label", "left_semi").join(ordinary, "label", "left_anti")
                pairs = labelled.unionByName(around.withColumn("known", F.lit(True))).unionByName(others.select(labelled.columns))
                searched = trusted
            if done < rounds:
                trusted = trusted_values(pairs, trusted_labels(pairs, done, least_values, trust))
            if not trusted:
                break
        mentions = mentions.unionByName(others)
    labels = trusted_labels(pairs, rounds, least_values, trust)
    new = (mentions.where("not known").join(labels.select("label"), "label", "left_semi")
           .groupBy("t1", "t2").agg(F.sort_array(F.collect_set(F.struct("kind", "start", "end"))).alias("more")))
    # a value can stand behind a label and between known words, with other ends
    new = new.withColumn("more", F.expr("filter(more, (s, i) -> i = 0 or s.start >= more[i - 1].end)"))
    new = size_checked_broadcast(new, BROADCAST_ROWS)
    spans = F.concat("spans", F.coalesce("more", F.array().cast("array<struct<kind:string,start:long,end:long>>")))
    return found.join(new, ["t1", "t2"], "left").select(
        "doc_id", *[f"n_{k}" for k in KINDS], "base_sha256",
        F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",").alias("spans"),
        F.coalesce(F.size("more"), F.lit(0)).cast("long").alias("n_found"))


FOUND_NAMES = [*(f"n_{k}" for k in KINDS), "base_sha256", "spans", "mentions", "seeds"]
