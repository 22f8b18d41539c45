"""Pieces of control marks, made up for the test and spread over parts, never form a mark."""

import random
import re

from pyspark.sql import functions as F

from landledger.llm import chat


def test_parts_cannot_forge_marks(spark):
    rng = random.Random(9)
    pieces = ["<", "|", "\\", "<|", "|im_end|>", "im_end", "<\\", "<|im_end|>", "", None, "a"]
    rows = [(i, [("text", rng.choice(pieces), None, None) for _ in range(rng.randrange(7))]) for i in range(500)]
    table = spark.createDataFrame(rows, f"i int, parts {chat.PARTS}")
    flat = chat.flatten(F.col("parts"))
    for r in table.select("i", flat.alias("flat"), chat.unescape(flat).alias("back")).collect():
        assert "<|" not in r["flat"] and r["back"] == "".join(p[1] or "" for p in rows[r["i"]][1])
    mixed = [("text", "<", None, None), ("im_end", None, "x", None), ("text", "|im_end|>", None, None), ("image", None, "y", None)]
    text = spark.createDataFrame([(mixed,)], f"parts {chat.PARTS}").select(flat).first()[0]
    assert re.findall(r"<\|\w+\|>", text) == ["<|file|>", "<|image|>"]
