"""Scalar functions: labels, outward codes, postcode classes and the two roundings."""

from pyspark.sql import functions as F

from landledger.functions.codes import (is_known_code, month_name, property_type_label,
                                        tenure_chart_label, tenure_name)
from landledger.functions.numeric import div_half_away, half_even
from landledger.functions.postcode import outward_code, postcode_defect


def _values(spark, rows, schema, expr):
    df = spark.createDataFrame(rows, schema)
    return [r[0] for r in df.select(expr).collect()]


def test_property_type_label_passes_unknown_codes(spark):
    codes = [("D",), ("S",), ("T",), ("F",), ("O",), ("d",), ("X",), (None,)]
    got = _values(spark, codes, "c string", property_type_label("c"))
    assert got == ["Detached", "Semi-detached", "Terraced", "Flat/Maisonette", "Other",
                   "d", "X", None]


def test_tenure_labels(spark):
    codes = [("F",), ("L",), ("U",), (None,)]
    assert _values(spark, codes, "c string", tenure_name("c")) == ["Freehold", "Leasehold", "U", None]
    assert _values(spark, codes, "c string", tenure_chart_label("c")) == [
        "Freehold", "Leasehold", "Leasehold", "Leasehold"]


def test_month_names(spark):
    got = _values(spark, [(1,), (12,), (None,)], "m int", month_name("m"))
    assert got == ["Jan", "Dec", None]


def test_outward_code(spark):
    rows = [("AB1 2CD",), ("AB12CD",), ("",), (" AB1 2CD",), ("AB1 2CD",), (None,),
            ("ab1 2cd",), ("QV14 2AB  ",)]
    got = _values(spark, rows, "p string", outward_code("p"))
    assert got == ["AB1", "AB12CD", None, None, "AB1", None, "ab1", "QV14"]


def test_postcode_defect_classes(spark):
    rows = [(None,), ("",), (" AB1 2CD",), ("AB1 2CD ",), ("AB12CD",), ("ab1 2cd",),
            ("AB1 2CD",), ("AB1  2CD",), ("AB1 2CD",), ("AB1 2C3",)]
    got = _values(spark, rows, "p string", postcode_defect("p"))
    assert got == ["missing", "empty", "leading_space", "trailing_space", "no_space",
                   "lower_case", "odd_space", "odd_space", "well_formed", "other"]


def test_known_codes_are_exact(spark):
    rows = [("property_type", "D"), ("property_type", "d"), ("record_status", "D"),
            ("duration", "U"), ("new_build", None)]
    got = _values(spark, rows, "c string, v string", is_known_code("c", "v"))
    assert got == [True, False, True, False, False]


def test_half_even_and_half_away(spark):
    # 1 in 16 is 6.25%: half to even gives 6.2, half away from zero 6.3
    rows = [(1, 16), (3, 16), (-7, 2), (5, 2), (2, 3)]
    df = spark.createDataFrame(rows, "a long, b long")
    even = [r[0] for r in df.select(half_even(F.col("a") / F.col("b") * 100, 1)).collect()]
    away = [r[0] for r in df.select(div_half_away(F.col("a") * 1000, F.col("b")) / 10.0).collect()]
    assert even == [6.2, 18.8, -350.0, 250.0, 66.7]
    assert away == [6.3, 18.8, -350.0, 250.0, 66.7]
    halves = [r[0] for r in df.select(div_half_away("a", "b")).collect()]
    assert halves == [0, 0, -4, 3, 1]
