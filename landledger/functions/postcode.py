"""Postcode parsing and quality classes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# (?U) makes \s and \S follow Unicode white space, so a non-breaking space
# ends the outward code just like an ASCII space.
_OUTWARD = r"(?U)^\S+"

# A full postcode: outward code of one or two letters, a digit and an
# optional letter or digit; one space; inward code of a digit and two letters.
WELL_FORMED_POSTCODE = r"^[A-Z]{1,2}[0-9][A-Z0-9]? [0-9][A-Z]{2}$"

# Quality classes in the order they are tested; a postcode takes the first that fits.
POSTCODE_DEFECTS = [
    "missing", "empty", "leading_space", "trailing_space", "no_space",
    "lower_case", "odd_space", "well_formed", "other",
]


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def outward_code(postcode: str | Column = "postcode") -> Column:
    """The leading run of non-white-space characters; null for null, empty or space-led text."""
    return F.regexp_substr(_col(postcode), F.lit(_OUTWARD))


def postcode_defect(postcode: str | Column = "postcode") -> Column:
    """The first quality class that fits a postcode (see POSTCODE_DEFECTS)."""
    p = _col(postcode)
    return (F.when(p.isNull(), F.lit("missing"))
            .when(p == "", F.lit("empty"))
            .when(p.rlike(r"(?U)^\s"), F.lit("leading_space"))
            .when(p.rlike(r"(?U)\s$"), F.lit("trailing_space"))
            .when(~p.rlike(r"(?U)\s"), F.lit("no_space"))
            .when(p.rlike(r"\p{Ll}"), F.lit("lower_case"))
            .when(~p.rlike(r"(?U)^\S+ \S+$"), F.lit("odd_space"))
            .when(p.rlike(WELL_FORMED_POSTCODE), F.lit("well_formed"))
            .otherwise(F.lit("other")))
