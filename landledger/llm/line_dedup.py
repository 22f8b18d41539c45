"""Removal of lines that repeat across a corpus, exactly or with one character edited.

Near copies are found by a deletion-neighbourhood join: two lines are within
one edit when deleting at most one character from each gives the same string.
Deleting every character of every line would multiply the corpus by its line
length, so the place of the edit is narrowed first:

1. An edit leaves one half of a line as it was. Only lines that share a half
   with a different line go on.
2. Those lines are cut into about as many windows as a window has characters.
   Lines that agree outside one window may differ only inside it.
3. Inside such a window, every single deletion is emitted as a hashed key.

A key links its lines to the earliest of them, so no pairs are listed, and
each link is verified by edit distance. Only Spark's own functions are used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landledger.operators.joins import join_on_keys, size_checked_broadcast
from landledger.session import reliable_checkpoint

# Shorter lines go only if they repeat exactly: one edit makes them another word.
MIN_CHARS = 20
PLACE = ["doc_id", "text_id", "line_no"]
# Rows of fixed width (under 80 bytes) up to this number are broadcast.
BROADCAST_ROWS = 200_000

# m is the length that a line is compared at: its own, or one less against shorter lines.
HALVES = [f"xxhash64(m{k}, {side})" for k in (0, 1) for side in (
    f"0, right(line, m{k} - int(ceil(m{k} / 2)))", f"1, left(line, int(ceil(m{k} / 2)))")]

# All windows of a line: ``context`` hashes what lies around, ``inner`` is the window itself.
WINDOWS = """flatten(transform(array(n, n - 1), m -> transform(
    sequence(0, int(ceil(m / ceil(sqrt(m)))) - 1), q -> named_struct(
        'longer', n - m,
        'context', xxhash64(m, q, left(line, int(q * ceil(sqrt(m)))),
                            right(line, int(greatest(m - (q + 1) * ceil(sqrt(m)), 0)))),
        'inner', substring(line, int(q * ceil(sqrt(m))) + 1,
                           int(n - q * ceil(sqrt(m)) - greatest(m - (q + 1) * ceil(sqrt(m)), 0)))))))"""

# Every deletion inside a window. Lines of equal length share the place of a replaced character;
# a shorter line as it is equals a longer one without its added character.
DELETIONS = """concat(
    if(longer = 0, array(named_struct('role', 'short', 'key', xxhash64(context, 0, inner))), array()),
    transform(sequence(1, char_length(inner)), i -> named_struct(
        'role', if(longer = 0, 'same', 'long'),
        'key', xxhash64(context, if(longer = 0, i, 0), concat(left(inner, i - 1), substring(inner, i + 1))))))"""


def _lines(docs: DataFrame) -> DataFrame:
    """The lines of all texts and where they stand, without blank ones."""
    return (docs.select("doc_id", F.xxhash64("text").alias("text_id"),
                        F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
            .where(F.col("line").rlike(r"(?U)\S")))


def _hashed(lines: DataFrame) -> DataFrame:
    """128 bits that stand for a line."""
    return lines.withColumns({"h1": F.xxhash64("line"), "h2": F.xxhash64(F.lit(1), "line")})


def _shared(rows: DataFrame, key: str) -> DataFrame:
    """The rows whose key occurs more than once."""
    return rows.join(rows.groupBy(key).agg(F.count("*").alias("n_rows")).where("n_rows > 1"), key, "left_semi")


def near_copies(lines: DataFrame) -> DataFrame:
    """(h1, h2) of the lines that have an earlier one within one edit.

    ``lines`` holds distinct lines: h1, h2, first (where it first stands, any
    orderable type) and line.
    """
    windows = lines.withColumn("n", F.char_length("line")).select("h1", "h2", "first", F.inline(F.expr(WINDOWS)))
    variants = _shared(reliable_checkpoint(windows), "context").select("h1", "h2", "first", F.inline(F.expr(DELETIONS)))
    variants = reliable_checkpoint(variants.distinct())
    earliest = variants.groupBy("key").agg(*[
        F.min(F.when(F.col("role") == role, F.col("first"))).alias(role) for role in ("same", "short", "long")])
    partner = (F.when(F.col("role") == "same", F.col("same")).when(F.col("role") == "short", F.col("long"))
               .otherwise(F.col("short")))
    linked = (variants.join(earliest, "key").select("h1", "h2", "first", partner.alias("other"))
              .where("other < first").distinct())
    others = lines.select(F.col("first").alias("other"), F.col("line").alias("other_line"))
    return (linked.join(lines.select("h1", "h2", "line"), ["h1", "h2"]).join(others, "other")
            .where(F.levenshtein("line", "other_line", 1) >= 0).select("h1", "h2").distinct())


def repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """(doc_id, text_id, removed): numbers of the lines to remove from each text that has any.

    The first place of a line, by doc_id and line number, stays unless an
    earlier line is within one edit of it; all later places go. Lines shorter
    than ``min_chars`` are compared exactly only, and blank lines stay.
    """
    lines = _lines(docs)
    edited = F.char_length(F.trim("line")) >= min_chars
    halved = _hashed(lines).withColumn("m0", F.char_length("line")).withColumn("m1", F.col("m0") - 1)
    halved = halved.select(F.struct(*PLACE).alias("place"), "h1", "h2",
                           *[F.when(edited, F.expr(half)).alias(f"half{k}") for k, half in enumerate(HALVES)])
    halves = [f"half{k}" for k in range(len(HALVES))]
    distinct = reliable_checkpoint(halved.groupBy("h1", "h2", *halves).agg(
        F.min("place").alias("first"), F.count("*").alias("n_places")))

    similar = distinct.where("half0 is not null").select("h1", "h2", "first", F.explode(F.array(*halves)).alias("half"))
    similar = _shared(similar, "half")
    similar = size_checked_broadcast(similar.select("h1", "h2", "first", "first.*").distinct(), BROADCAST_ROWS)
    texts = join_on_keys(lines, similar, PLACE).select("h1", "h2", "first", "line").dropDuplicates(["h1", "h2"])
    near = near_copies(reliable_checkpoint(texts)).withColumn("near", F.lit(True))

    again = (distinct.select("h1", "h2", "first", "n_places").join(near, ["h1", "h2"], "left")
             .where("n_places > 1 or near"))
    again = size_checked_broadcast(again, BROADCAST_ROWS)
    places = _hashed(lines).select(*PLACE, "h1", "h2").join(again, ["h1", "h2"])
    return (places.where(F.coalesce("near", F.lit(False)) | (F.struct(*PLACE) != F.col("first")))
            .groupBy("doc_id", "text_id").agg(F.collect_set("line_no").alias("removed")))


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``, and n_removed, the number of lines taken out.

    Every row stays, with its other columns as they are, but for an n_removed
    that the table already has, which is replaced. A text may become empty, and
    null stays null. Blank lines stay, and lines shorter than
    ``min_chars`` go only if they repeat exactly. Rows that repeat both doc_id
    and text count as one document.
    """
    removed = repeated_lines(docs, min_chars)
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id"), F.xxhash64("text").alias("text_id"))
    lines = F.split("row.text", "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("removed"))
    text = F.when(F.col("removed").isNull(), F.col("row.text")).otherwise(
        F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n"))
    columns = [text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns if c != "n_removed"]
    return join_on_keys(rows, removed, ["doc_id", "text_id"], "left").select(
        *columns, F.coalesce(F.size("removed"), F.lit(0)).alias("n_removed"))
