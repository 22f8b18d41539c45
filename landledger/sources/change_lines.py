"""Parsing the raw lines of the monthly change files.

Each landed line is classified in one pass of built-in expressions:

* one trailing carriage return is removed;
* empty lines and header lines (first field the bare text
  ``transaction_id``) are *skipped*;
* a line is *accepted* when it holds exactly 16 comma-separated fields (a
  field opening with a double quote runs to its closing quote, ``""`` being
  a literal quote), no quote is left open, the price is empty or an integer
  of at most 18 digits, the date is empty or a valid ``yyyy-MM-dd HH:mm``,
  and the five code fields are at most one character long;
* every other line is *rejected* with the first reason that applies:
  ``unclosed_quote``, ``field_count``, ``bad_price``, ``bad_date``, ``bad_code``.

Accepted lines carry the 16 sale fields: an empty price or date is null,
every other field keeps its exact text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landledger.schema import CODE_COLUMNS, PRICE_PATTERN, SALE_COLUMNS

SKIPPED = "skipped"
ACCEPTED = "accepted"
REJECTED = "rejected"

REJECT_REASONS = ["unclosed_quote", "field_count", "bad_price", "bad_date", "bad_code"]

# A complete quoted field and an unquoted field (no quotes inside). Possessive
# quantifiers keep the regex engine from backtracking on long lines.
_QUOTED = r'"(?:[^"]++|"")*+"'
_BARE = r'[^,"]*+'
_FIELD = f"(?:{_QUOTED}|{_BARE})"
# \z, unlike $, does not match before a final line break.
_WELL_FORMED = rf"^{_FIELD}(?:,{_FIELD})*+\z"
_OPEN_QUOTE = rf'^(?:{_FIELD},)*+"(?:[^"]++|"")*+\z'
# One field with the comma before it; applied to the line with a comma put in
# front, every match starts at a separator, so fields are read left to right
# in one pass and an empty field is never skipped.
_SEPARATED_FIELD = f",({_FIELD})"
_DATE = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2})\z"


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``status``, ``reason`` and the 16 typed sale fields to landed lines.

    Input columns: file_id, line_no, line (and any others, which are kept).
    ``reason`` is set for rejected lines only; the sale fields for accepted
    lines only.

    The split fields, the parsed date and the reason are each computed once
    in their own projection, and the result columns come out of a one-row
    ``inline`` generator: filters on ``status`` then stay above it instead of
    being pushed down with a copy of the parse for every field they touch.
    """
    text = F.when(F.col("line").endswith("\r"),
                  F.expr("substring(line, 1, length(line) - 1)")).otherwise(F.col("line"))
    s = F.col("_s")
    skipped = (s == "") | (s == "transaction_id") | s.startswith("transaction_id,")
    raw_fields = F.regexp_extract_all(F.concat(F.lit(","), s), F.lit(_SEPARATED_FIELD), 1)
    fields = F.transform(raw_fields, lambda f: F.when(
        f.startswith('"'),
        F.regexp_replace(F.substring(f, F.lit(2), F.length(f) - F.lit(2)), F.lit('""'), F.lit('"')),
    ).otherwise(f))
    step = (lines.withColumn("_s", text)
            .withColumn("_skip", skipped)
            .withColumn("_f", F.when(~F.col("_skip") & s.rlike(_WELL_FORMED), fields)))
    f = F.col("_f")
    date_text = F.get(f, F.lit(2))
    date_parts = [F.regexp_extract(date_text, _DATE, i).try_cast("int") for i in range(1, 6)]
    step = step.withColumn(
        "_date", F.when(date_text.rlike(_DATE),
                        F.call_function("try_make_timestamp_ntz", *date_parts, F.lit(0))))
    price_text = F.get(f, F.lit(1))
    date_ok = (date_text == "") | F.col("_date").isNotNull()
    price_ok = (price_text == "") | price_text.rlike(PRICE_PATTERN)
    code_ok = None
    for c in CODE_COLUMNS:
        test = F.length(F.get(f, F.lit(SALE_COLUMNS.index(c)))) <= 1
        code_ok = test if code_ok is None else code_ok & test
    reason = (F.when(F.col("_skip"), F.lit(None))
              .when(s.rlike(_OPEN_QUOTE), F.lit("unclosed_quote"))
              .when(f.isNull() | (F.size(f) != len(SALE_COLUMNS)), F.lit("field_count"))
              .when(~price_ok, F.lit("bad_price"))
              .when(~date_ok, F.lit("bad_date"))
              .when(~code_ok, F.lit("bad_code")))
    step = step.withColumn("_reason", reason)
    accepted = ~F.col("_skip") & F.col("_reason").isNull()
    status = (F.when(F.col("_skip"), F.lit(SKIPPED))
              .when(accepted, F.lit(ACCEPTED))
              .otherwise(F.lit(REJECTED)))
    typed = []
    for i, c in enumerate(SALE_COLUMNS):
        item = F.get(f, F.lit(i))
        if c == "price":
            value = F.when(item != "", item.try_cast("long"))
        elif c == "date_of_transfer":
            value = F.when(item != "", F.col("_date"))
        else:
            value = item
        typed.append(F.when(accepted, value).alias(c))
    result = F.struct(status.alias("status"), F.col("_reason").alias("reason"), *typed)
    return step.select(*lines.columns, F.inline(F.array(result)))
