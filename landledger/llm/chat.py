"""Chat transcripts with typed content parts, formatted as text with a loss mask.

A message is a list of parts: text, image, audio or document. Flattening
keeps their order: text stays text, every other part becomes a placeholder,
its reference is recorded, and the tokens it will expand to are counted.
Everything is built from Spark's own functions.

Format: ``<|im_start|>role<|im_sep|>content<|im_end|>`` per message. A control
string inside a text gets a backslash between ``<`` and ``|`` (one more where
there are some already), so it cannot be taken for a mark and can be undone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEP, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
PARTS = "array<struct<kind:string,text:string,ref:string,units:double>>"
# Tokens that a part takes per unit: image tiles, seconds of audio, document pages.
TOKENS_PER_UNIT = {"image": 256.0, "audio": 25.0, "document": 800.0}


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def text_part(text: Column) -> Column:
    """A content of one text part."""
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"), F.lit(None).cast("string").alias("ref"),
                            F.lit(None).cast("double").alias("units"))).cast(PARTS)


def _is_text(part: Column) -> Column:
    return F.coalesce(part["kind"], F.lit("text")) == "text"


def flatten(parts: Column) -> Column:
    """The parts as one text, in order, with a placeholder such as ``<|image|>`` per attachment.

    Neighbouring texts are joined before they are escaped, so no mark can be
    put together from them. Kinds without a rate appear as ``<|file|>``.
    """
    def add(done: Column, part: Column) -> Column:
        kind = F.when(part["kind"].isin(*TOKENS_PER_UNIT), part["kind"]).otherwise("file")
        placed = F.concat(done["text"], escape(done["open"]), F.lit("<|"), kind, F.lit("|>"))
        joined = F.concat(done["open"], F.coalesce(part["text"], F.lit("")))
        return F.struct(F.when(_is_text(part), done["text"]).otherwise(placed).alias("text"),
                        F.when(_is_text(part), joined).otherwise("").alias("open"))

    start = F.struct(F.lit("").alias("text"), F.lit("").alias("open"))
    return F.coalesce(F.aggregate(parts, start, add, lambda done: F.concat(done["text"], escape(done["open"]))), F.lit(""))


def attachments(parts: Column) -> Column:
    """kind, ref and expanded token count of every part but texts, in order.

    A part without units counts as one unit, a kind without a rate as one token per unit.
    """
    rates = F.create_map(*[F.lit(x) for pair in TOKENS_PER_UNIT.items() for x in pair])
    found = F.filter(F.coalesce(parts, F.array().cast(PARTS)), lambda p: ~_is_text(p))
    return F.transform(found, lambda p: F.struct(
        p["kind"].alias("kind"), p["ref"].alias("ref"),
        F.ceil(F.coalesce(p["units"], F.lit(1.0)) * F.coalesce(F.try_element_at(rates, p["kind"]), F.lit(1.0)))
        .alias("n_tokens")))


def format_chats(messages: DataFrame) -> DataFrame:
    """One row per conversation of ``messages`` (conv_id, turn, role, parts).

    Returns conv_id; segments, pieces of the formatted text with a flag that
    says whether the loss covers them (the contents of assistant messages);
    attachments; and attachment_tokens. Messages are ordered by turn (null
    first), ties by role and content, and repeated rows stay. Null roles,
    parts and texts are empty. Other columns are ignored.
    """
    message = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), "parts")
    chats = messages.groupBy("conv_id").agg(F.sort_array(F.collect_list(message)).alias("messages"))

    def segments(m: Column) -> Column:
        def segment(text, in_loss):
            return F.struct(text.alias("text"), in_loss.alias("in_loss"))
        return F.array(segment(F.concat(F.lit(START), escape(m["role"]), F.lit(SEP)), F.lit(False)),
                       segment(flatten(m["parts"]), m["role"] == "assistant"),
                       segment(F.lit(END), F.lit(False)))

    refs = F.flatten(F.transform("messages", lambda m: attachments(m["parts"])))
    return chats.select(
        "conv_id", F.flatten(F.transform("messages", segments)).alias("segments"), refs.alias("attachments"),
        F.aggregate(refs, F.lit(0).cast("long"), lambda total, a: total + a["n_tokens"]).alias("attachment_tokens"))


def formatted_text(segments: Column) -> Column:
    return F.array_join(segments["text"], "")


def read_turns(text: Column) -> Column:
    """(role, text) of each message, parsed from formatted text; placeholders stay as they are."""
    def turn(part: Column) -> Column:
        return F.struct(unescape(F.substring_index(part, SEP, 1)).alias("role"),
                        unescape(F.substring_index(F.substring_index(part, SEP, -1), END, 1)).alias("text"))
    # before the first mark there is nothing
    return F.transform(F.filter(F.split(text, r"<\|im_start\|>"), lambda _, i: i > 0), turn)


def chat_digests(chats: DataFrame) -> DataFrame:
    """Turn and loss digests per conversation, read back from the output of ``format_chats``."""
    turns = read_turns(F.col("formatted"))
    said = F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = F.array_join(F.transform(F.filter("segments", lambda s: s["in_loss"]), lambda s: unescape(s["text"])), "")
    return (chats.select("conv_id", "attachment_tokens", "segments", formatted_text(F.col("segments")).alias("formatted"),
                         loss.alias("loss"))
            .select("conv_id", F.size(turns).cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                    F.char_length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                    F.char_length("formatted").cast("long").alias("formatted_chars"), "attachment_tokens"))
