"""Labels for the code columns and month names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Property type codes of the register and their labels.
PROPERTY_TYPE_LABELS = {
    "D": "Detached",
    "S": "Semi-detached",
    "T": "Terraced",
    "F": "Flat/Maisonette",
    "O": "Other",
}

# Known values of each code column; anything else (including lower case) is unknown.
KNOWN_CODES = {
    "property_type": ["D", "S", "T", "F", "O"],
    "new_build": ["Y", "N"],
    "duration": ["F", "L"],
    "ppd_category": ["A", "B"],
    "record_status": ["A", "C", "D"],
}

# Abbreviated month names, January first.
MONTH_NAMES = ["Jan", "Feb", "Mar", "Apr", "May", "Jun",
               "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def property_type_label(code: str | Column = "property_type") -> Column:
    """Label of a property type code; unknown codes pass through, null stays null."""
    code = _col(code)
    expr = None
    for key, label in PROPERTY_TYPE_LABELS.items():
        expr = (F.when(code == key, F.lit(label)) if expr is None
                else expr.when(code == key, F.lit(label)))
    return expr.otherwise(code)


def tenure_name(code: str | Column = "duration") -> Column:
    """Dashboard tenure: F Freehold, L Leasehold, any other code unchanged."""
    code = _col(code)
    return (F.when(code == "F", F.lit("Freehold"))
            .when(code == "L", F.lit("Leasehold"))
            .otherwise(code))


def tenure_chart_label(code: str | Column = "duration") -> Column:
    """Chart tenure: Freehold for exactly F, Leasehold for anything else (null too)."""
    code = _col(code)
    return F.when(code.eqNullSafe(F.lit("F")), F.lit("Freehold")).otherwise(F.lit("Leasehold"))


def month_name(month: str | Column) -> Column:
    """Jan..Dec for 1..12, null otherwise."""
    names = F.array(*[F.lit(m) for m in MONTH_NAMES])
    m = _col(month)
    return F.when(m.between(1, 12), F.element_at(names, m.cast("int")))


def is_known_code(column_name: str | Column, value: str | Column) -> Column:
    """True when ``value`` is a known code of the named code column; false for null."""
    column_name, value = _col(column_name), _col(value)
    expr = None
    for name, codes in KNOWN_CODES.items():
        test = value.isin(codes)
        expr = (F.when(column_name == name, test) if expr is None
                else expr.when(column_name == name, test))
    return F.coalesce(expr.otherwise(F.lit(False)), F.lit(False))
