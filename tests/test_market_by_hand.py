"""Market results on a few made-up sales with values worked out by hand."""

import datetime

import pytest
from pyspark.sql import functions as F

from landledger.plans import changes, dashboard, market, quality, releases
from landledger.schema import CHANGE_FILE_SCHEMA, CHANGE_LINE_SCHEMA, SALE_COLUMNS, SALE_SCHEMA
from landledger.sources.sales import read_extract_csv


def day(month, d=1):
    return datetime.datetime(2024, month, d)


def sales(spark, *rows):
    """Sales from the fields that matter, all others null or plain."""
    usual = dict.fromkeys(SALE_COLUMNS) | {"transaction_id": "{1}", "county": "X", "property_type": "D"}
    return spark.createDataFrame([tuple((usual | r)[c] for c in SALE_COLUMNS) for r in rows], SALE_SCHEMA)


def test_mix_adjusted_index(spark):
    def sale(kind, price, month):
        return {"property_type": kind, "price": price, "date_of_transfer": day(month)}
    # only the mix moves in February; in March flats cost 10% more
    df = sales(spark, sale("D", 400, 1), sale("F", 100, 1), sale("F", 100, 2), sale("F", 100, 2), sale("F", 110, 3),
               sale("O", 9, 1), sale("D", None, 1))
    got = {r["month"]: (r["sales"], r["price_index"]) for r in market.county_mix_adjusted_index(df).collect()}
    assert got[1][0] == 2 and got[2] == (2, pytest.approx(100)) and got[3] == (1, pytest.approx(110))


def test_resales(spark):
    def sale(saon, price, month, paon="1 a"):
        return {"postcode": "ab1 2cd", "paon": paon, "saon": saon, "price": price, "date_of_transfer": day(month)}
    df = sales(spark, sale("", 100, 1), sale(None, 90, 1), sale("", 150, 3, "1 A"), sale("", 0, 4), sale("", 5, 5),
               sale("FLAT 2", 70, 2), sale("", 1, 2, " "))
    got = [(r["paon"], r["previous_price"], r["price"], r["change_pct"])
           for r in market.resale_price_changes(df).orderBy("date_of_transfer").collect()]
    assert got == [("1A", 100, 150, 50.0), ("1A", 150, 0, -100.0), ("1A", 0, 5, None)]


def test_register_as_of(spark):
    line = '"{{1}}","{}","2024-01-01 00:00","","D","N","F","","","","","","","","A","C"'
    lines = spark.createDataFrame([(k, 1, line.format(k), day(1)) for k in (1, 2)], CHANGE_LINE_SCHEMA)
    files = spark.createDataFrame([(k, f"f{k}", f"2025-0{k}", day(1), 1, "0" * 64) for k in (1, 2)], CHANGE_FILE_SCHEMA)
    base = sales(spark, {"price": 0})
    prices = [changes.register_as_of(base, lines, files, p).first()["price"] for p in ("2024-12", "2025-01", "2025-02")]
    assert prices == [0, 1, 2]


def test_release_reports_changed_answers(spark, tmp_path):
    line = '"{2}","30","2024-01-01 00:00","","F","N","F","","","","","","","","A","C"'
    lines = spark.createDataFrame([(1, 1, line, day(1)), (1, 2, "torn", day(1))], CHANGE_LINE_SCHEMA)
    files = spark.createDataFrame([(1, "f", "2025-01", day(1), 1, "0" * 64)], CHANGE_FILE_SCHEMA)
    base = sales(spark, {"price": 10}, {"transaction_id": "{2}", "price": 20, "property_type": "T"})

    def released(name, landed):
        rows = releases.release_month(spark, base, landed, files, "released_sales", str(tmp_path / name)).collect()
        return {r["question_id"]: tuple(r)[1:] for r in rows}
    # the terraced house became a flat, and detached houses stay as they are
    first = released("a", lines)
    assert len(first) == 8 and first["by-property-type"] == (2, 1, 1) and released("b", lines) == first
    assert sorted(r["price"] for r in spark.table("released_sales").collect()) == [10, 30]
    assert spark.table(dashboard.table_name("by-property-type")).count() == 2
    assert spark.read.parquet(str(tmp_path / "a" / "quarantine")).count() == 1
    assert {r[1:] for r in released("c", lines.where("line = 'torn'")).values()} == {(0, 0)}


def test_repeats_by_id(spark):
    df = sales(spark, {"price": 1}, {"price": 1}, {"price": 2}, {"transaction_id": "{2}"})
    assert [tuple(r) for r in quality.duplicate_transactions(df).collect()] == [("{1}", 3, 2, 1, 2)]
    assert quality.exact_duplicate_removal(df).count() == 3


def test_questions_outlive_their_session(spark, tmp_path):
    df = sales(spark, *[{"price": 10, "date_of_transfer": day(1)}] * 2)
    for run in ("a", "b"):
        dashboard.publish_questions(spark, df, str(tmp_path / run))
    found = {r["question_id"]: r for r in dashboard.question_catalog(spark.newSession()).collect()}
    assert len(found) == 8 and found["by-property-type"]["row_count"] == 1
    assert found["leasehold-share"]["title"] == "Leasehold Share by Property Type"
    assert found["leasehold-share"]["column_names"] == ["Property Type", "Total", "Leasehold Count", "Leasehold %"]
    assert all(r["description"] for r in found.values())


@pytest.mark.parametrize("fields", [15, 17])
def test_wrong_field_count_fails(spark, tmp_path, fields):
    (tmp_path / "x.csv").write_text(",".join(['""'] * fields) + "\n")
    with pytest.raises(Exception, match="(?i)malformed"):
        read_extract_csv(spark, str(tmp_path / "x.csv")).groupBy("duration").count().collect()


def test_two_carriage_returns_are_rejected(spark):
    good = ",".join(['"{1}"', '"1"', *['""'] * 14])
    lines = spark.createDataFrame([(1, 1, good + "\r", day(1)), (1, 2, good + "\r\r", day(1))], CHANGE_LINE_SCHEMA)
    assert [r["line_no"] for r in changes.line_rejects(lines).collect()] == [2]
