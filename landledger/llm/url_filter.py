"""URL filter: listed rules first, then a word model for everything else.

Names in hosts are often several words written together. A unigram model of
the pages' own text splits them with the Viterbi algorithm. Multinomial naive
Bayes then scores the words of host and path. It learns from the URLs
themselves: those whose host contains a word of a block list are the bad
examples, all others the good ones.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landledger.session import reliable_checkpoint

LONGEST_WORD = 20
BAD_WORDS = ("adult", "ads", "bet", "bets", "betting", "casino", "escort", "gambling", "loans", "lottery", "pills",
             "poker", "porn", "replica", "sex", "slots", "spam", "viagra", "warez", "xxx")
SMOOTHING = 1.0
# A word in more than one of this many rows is common; there are fewer common words than this.
COMMON = 10_000


def host_of(url: Column) -> Column:
    """From after the first :// up to /, ?, # or the end, A-Z in lower case; empty without ://."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ?, # or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Iterable[str]) -> Column:
    """The longest rule (``host/path``) that fits, or null. A rule covers subdomains and longer paths."""
    found = [F.lit(None).cast("string")]
    for rule in sorted(rules, key=len):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        found.append(F.when(fits, F.lit(rule)))
    return F.coalesce(*reversed(found))


def count_words(texts: DataFrame, column: str) -> DataFrame:
    """(word, n): how often each run of a-z occurs in all texts, in lower case."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen: Counter[str] = Counter()
            for text in batch[column].dropna():
                seen.update(re.findall(r"[a-z]+", text.lower()))
            yield pd.DataFrame({"word": list(seen), "n": list(seen.values())})

    return (texts.select(column).mapInPandas(count, "word string, n long")
            .where(F.length("word") <= LONGEST_WORD).groupBy("word").agg(F.sum("n").alias("n")))


def split_name(name: str, counts: dict[str, int], total: int) -> list[str]:
    """The most likely words of a name. An unknown word costs more the longer it is."""
    best = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        best.append(min((best[start][0] + math.log(total) + (
            -math.log(counts[word]) if (word := name[start:end]) in counts else math.log(10) * (end - start)), start)
            for start in range(max(0, end - LONGEST_WORD), end)))
    words, end = [], len(name)
    while end:
        words.append(name[best[end][1]:end])
        end = best[end][1]
    return words[::-1]


def join_words(rows: DataFrame, words: DataFrame) -> DataFrame:
    """``rows`` left-joined with ``words`` on their column ``word``.

    Words such as "com" would send a large part of all rows to one task. The
    common ones are few by definition, so they are broadcast, and only the
    rows of other words are shuffled.
    """
    sizes = reliable_checkpoint(rows.groupBy("word").agg(F.count("*").alias("n_rows")))
    total = sizes.agg(F.sum("n_rows")).first()[0] or 0
    common = sizes.where(F.col("n_rows") * COMMON > total).select("word")
    common = F.broadcast(reliable_checkpoint(common.join(words, "word", "left")))
    others = rows.join(common.select("word"), "word", "left_anti").join(words, "word", "left")
    return rows.join(common, "word").unionByName(others)


def segment_names(names: DataFrame, words: DataFrame) -> DataFrame:
    """(name, words) for each distinct ``name`` of a-z, given the counts (word, n).

    Only the counts of substrings are brought to a name, never the whole vocabulary.
    """
    words = reliable_checkpoint(words)
    total = words.agg(F.sum("n")).first()[0] or 1
    pieces = F.expr(f"""flatten(transform(sequence(1, length(name)), i ->
        transform(sequence(1, least({LONGEST_WORD}, length(name) - i + 1)), n -> substring(name, i, n))))""")
    names = reliable_checkpoint(names.where("name <> ''").distinct())
    parts = names.select("name", F.explode(F.array_distinct(pieces)).alias("word"))
    known = join_words(parts, words).groupBy("name").agg(
        F.collect_list(F.when(F.col("n").isNotNull(), F.struct("word", "n"))).alias("known"))

    @F.pandas_udf("array<string>")
    def split(batch: pd.Series, found: pd.Series) -> pd.Series:
        return pd.Series([split_name(name, {k["word"]: k["n"] for k in own}, total)
                          for name, own in zip(batch, found, strict=True)], dtype=object)

    return known.select("name", split("name", "known").alias("words"))


def word_scores(urls: DataFrame, bad_words: Iterable[str]) -> DataFrame:
    """Naive Bayes log-odds of being bad for each distinct row of ``urls`` (host, path, n, words)."""
    bad = F.arrays_overlap("host_words", F.array(*[F.lit(w) for w in bad_words]))
    labelled = reliable_checkpoint(urls.withColumn("bad", F.coalesce(bad, F.lit(False)).cast("long")))
    tokens = labelled.select("host", "path", "n", "bad", F.explode("words").alias("word"))
    counts = tokens.groupBy("word").agg(F.sum(F.col("n") * F.col("bad")).alias("b"),
                                        F.sum(F.col("n") * (1 - F.col("bad"))).alias("g"))
    b, g, size = counts.agg(F.coalesce(F.sum("b"), F.lit(0)), F.coalesce(F.sum("g"), F.lit(0)), F.count("*")).first()
    n_bad, n_all = labelled.agg(F.coalesce(F.sum(F.col("n") * F.col("bad")), F.lit(0)),
                                F.coalesce(F.sum("n"), F.lit(0))).first()
    prior = math.log((n_bad + SMOOTHING) / (n_all - n_bad + SMOOTHING))
    shift = math.log((g + SMOOTHING * (size + 1)) / (b + SMOOTHING * (size + 1)))
    weights = counts.select("word", (F.log(F.col("b") + SMOOTHING) - F.log(F.col("g") + SMOOTHING) + shift).alias("w"))
    sums = join_words(tokens, weights).groupBy("host", "path").agg(F.sum("w").alias("w"))
    return sums.select("host", "path", (F.col("w") + prior).alias("score"))


def judge_urls(pages: DataFrame, rules: dict[str, str], text: str = "html",
               bad_words: Iterable[str] = BAD_WORDS) -> DataFrame:
    """(page_id, host, path, rule, verdict, score) per row of ``pages`` (page_id, url and a text column).

    ``rules`` maps ``host/path`` to allow or block. Without a fitting rule, a
    URL is blocked when its words speak more for the bad examples. URLs that
    are null or lack :// have an empty host and path, no words, and are
    allowed. Repeated rows are all judged; other columns are ignored.
    """
    judged = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    urls = judged.groupBy("host", "path").agg(F.count("*").alias("n"))
    runs = F.regexp_extract_all("host", F.lit("([a-z]+)"), F.lit(1))
    names = judged.select("host").distinct().select("host", F.explode(runs).alias("name"))
    split = segment_names(names.select("name"), count_words(pages, text))
    hosts = names.join(split, "name").groupBy("host").agg(F.flatten(F.collect_list("words")).alias("host_words"))
    path_words = F.regexp_extract_all(F.lower("path"), F.lit("([a-z]+)"), F.lit(1))
    worded = urls.join(hosts, "host", "left").withColumn(
        "words", F.concat(F.coalesce("host_words", F.array().cast("array<string>")), path_words))
    scores = word_scores(worded, bad_words)
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    verdicts = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair]) if rules else None
    ruled = F.try_element_at(verdicts, F.col("rule")) if rules else F.lit(None).cast("string")
    return (judged.join(scores, ["host", "path"], "left").withColumn("rule", rule)
            .select("page_id", "host", "path", "rule",
                    F.coalesce(ruled, F.when(F.col("score") > 0, "block").otherwise("allow")).alias("verdict"), "score"))
