"""Spark's change-line classification agrees with the plain-Python scanner on random lines.

The lines are made up for the test: mostly well-formed 16-field records with
random damage (quotes, commas, carriage returns, long codes, bad prices and dates).
"""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from landledger.sources.change_lines import classify_lines
from tests.line_scanner import classify

TEXT = st.text(alphabet='AB1 ,"\r-:', max_size=6)
PRICE = st.one_of(st.just(""), st.integers(0, 10**19).map(str), st.sampled_from(["£250,000", "1O0", "-5"]))
DATE = st.one_of(st.just(""), st.sampled_from(["2025-02-28 10:07", "2024-02-29 00:00", "2025-02-30 00:00",
                                                "31/01/2026", "2025-1-02 00:00", "2025-01-02 24:00"]))
CODE = st.sampled_from(["", "D", "d", "DD", "YES", '"'])


def quote(field: str) -> str:
    return '"' + field.replace('"', '""') + '"'


@st.composite
def record_line(draw):
    fields = [draw(TEXT) for _ in range(16)]
    fields[1], fields[2] = draw(PRICE), draw(DATE)
    for i in (4, 5, 6, 14, 15):
        fields[i] = draw(CODE)
    parts = [quote(f) if draw(st.booleans()) or any(c in f for c in ',"') else f for f in fields]
    count = draw(st.sampled_from([16, 16, 16, 15, 17]))
    parts = (parts + [quote("X")])[:count]
    line = ",".join(parts)
    damage = draw(st.sampled_from(["none", "none", "cut", "cr", "header", "empty", "stray"]))
    if damage == "cut":
        line = line[:draw(st.integers(0, len(line)))]
    elif damage == "cr":
        line += "\r"
    elif damage == "header":
        line = "transaction_id,price" + draw(st.sampled_from(["", "\r"]))
    elif damage == "empty":
        line = draw(st.sampled_from(["", "\r", "\r\r"]))
    elif damage == "stray":
        pos = draw(st.integers(0, len(line)))
        line = line[:pos] + '"' + line[pos:]
    return line


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(record_line(), min_size=1, max_size=40))
def test_spark_and_scanner_agree(spark, lines):
    df = spark.createDataFrame([(1, i, line) for i, line in enumerate(lines)],
                               "file_id long, line_no long, line string")
    got = {r["line_no"]: r for r in classify_lines(df).collect()}
    for i, line in enumerate(lines):
        status, reason, record = classify(line)
        row = got[i]
        assert (row["status"], row["reason"]) == (status, reason), repr(line)
        if status == "accepted":
            assert [row[c] for c in row.asDict() if c not in ("file_id", "line_no", "line", "status", "reason")] == record, repr(line)
