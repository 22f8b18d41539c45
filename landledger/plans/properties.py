"""The same property in different sale records, despite typing errors in its address."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landledger.operators.components import components

WORD = r"[\p{L}\p{N}]+"
# Words from this length on may hold a typing error, unless they have a digit.
LEAST_TYPED = 3


def _may_differ(word: Column) -> Column:
    return (F.length(word) >= LEAST_TYPED) & ~word.rlike(r"\p{N}")


def _swapped(a: Column, b: Column) -> Column:
    """Whether two neighbouring characters of ``a`` stand the other way round in ``b``."""
    def swap(i: Column) -> Column:
        one = F.lit(1)
        return F.concat(F.substring(a, one, i - 1), F.substring(a, i + 1, one), F.substring(a, i, one),
                        F.substring(a, i + 2, F.length(a))) == b
    return F.exists(F.sequence(F.lit(1), F.length(a) - 1), swap)


def same_word(a: Column, b: Column) -> Column:
    """Whether two words are equal, or one typing error apart and long enough."""
    distance = F.levenshtein(a, b, 2)  # -1 beyond two
    typed = (distance == 1) | ((distance == 2) & (F.length(a) == F.length(b)) & _swapped(a, b))
    return (a == b) | (_may_differ(a) & _may_differ(b) & typed)


def _with_company(listed: DataFrame) -> DataFrame:
    """The addresses that share postcode, numbers and short words with another; only those can match."""
    alike = Window.partitionBy(F.xxhash64("postcode", F.to_json("fixed", {"ignoreNullFields": "false"})))
    return listed.withColumn("company", F.count("*").over(alike)).where("company > 1").drop("company")


def property_matching(sales: DataFrame) -> DataFrame:
    """(postcode, address, property, sales) per distinct address; ``property`` names the first address of each property.

    Addresses of one postcode match when each word equals its counterpart or
    is one typing error away; matches chain. Only addresses meet that agree in
    every number and short word, and in the first longer word but for one
    deleted character. Any two words one error apart have such a deletion in
    common.
    """
    plain = F.regexp_replace(F.upper("postcode"), r"(?U)\s+", "")
    words = F.regexp_extract_all(F.upper(F.concat_ws(" ", "saon", "paon", "street")), F.lit(WORD), F.lit(0))
    addresses = (sales.where(F.col("postcode").rlike(WORD) & F.col("paon").rlike(WORD))
                 .select(plain.alias("postcode"), F.array_join(words, " ").alias("address"))
                 .groupBy("postcode", "address").agg(F.count("*").alias("sales")))
    listed = addresses.select("postcode", "address", F.split("address", " ").alias("words"))
    fixed = F.transform("words", lambda w: F.when(~_may_differ(w), w))
    typed = F.get(F.filter("words", _may_differ), F.lit(0))
    shorter = F.transform(F.sequence(F.lit(1), F.length("typed")), lambda i: F.concat(
        F.substring(F.col("typed"), F.lit(1), i - 1), F.substring(F.col("typed"), i + 1, F.length("typed"))))
    keyed = (_with_company(listed.withColumn("fixed", fixed)).withColumn("typed", typed).where("typed is not null")
             .withColumn("variant", F.explode(F.array_distinct(F.concat(F.array("typed"), shorter)))))
    key = F.xxhash64("postcode", F.to_json("fixed", {"ignoreNullFields": "false"}), "variant").alias("key")
    ours = keyed.select(key, F.col("postcode").alias("p"), F.col("address").alias("x"), F.col("words").alias("xs"))
    theirs = ours.withColumnsRenamed({"p": "q", "x": "y", "xs": "ys"})
    alike = F.forall(F.zip_with("xs", "ys", same_word), lambda same: same)
    links = ours.join(theirs, "key").where((F.col("x") < F.col("y")) & F.expr("p = q and size(xs) = size(ys)") & alike)
    # a postcode has no white space, so it ends at the first space
    roots = components(links.select(F.concat_ws(" ", "p", "x").alias("a"), F.concat_ws(" ", "q", "y").alias("b")))
    place = F.concat_ws(" ", "postcode", "address")
    first = F.expr("substring(root, length(postcode) + 2)")
    return addresses.join(roots, place == roots["node"], "left").select(
        "postcode", "address", F.coalesce(first, "address").alias("property"), "sales")
