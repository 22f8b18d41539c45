"""Change-file plans against a plain-Python scanner and merge over the same tables."""

import os

import pandas as pd
import pytest

from landledger import jobs
from landledger.plans.changes import line_rejects, parsed_records
from tests.line_scanner import classify
from tests.support import data_dir, rows_of

FOLDERS = ["sf0.01", "odd"]


def _tables(folder):
    path = data_dir(folder)
    if not os.path.exists(os.path.join(path, "change_file_lines.parquet")):
        pytest.skip(f"no change files in {path}")
    lines = pd.read_parquet(os.path.join(path, "change_file_lines.parquet"))
    files = pd.read_parquet(os.path.join(path, "change_files.parquet"))
    return path, lines, files


def _classified(lines):
    out = []
    for r in lines.itertuples(index=False):
        status, reason, record = classify(r.line)
        out.append((r.file_id, r.line_no, r.line, status, reason, record))
    return out


def _sorted(rows):
    return sorted(rows, key=repr)


@pytest.mark.parametrize("folder", FOLDERS)
def test_parse_and_rejects(spark, folder):
    path, lines, _ = _tables(folder)
    ref = _classified(lines)
    expected = [(f, n, *rec) for f, n, _, st, _, rec in ref if st == "accepted"]
    got = rows_of(jobs.update_file_parse(spark, path).toPandas())
    assert _sorted(got) == _sorted(rows_of(pd.DataFrame(expected)))
    rejects = [(f, n, line, reason) for f, n, line, st, reason, _ in ref if st == "rejected"]
    assert _sorted(rows_of(jobs.update_line_rejects(spark, path).toPandas())) == _sorted(rejects)


@pytest.mark.parametrize("folder", FOLDERS)
def test_load_audit(spark, folder):
    path, lines, files = _tables(folder)
    ref = pd.DataFrame([(f, st) for f, _, _, st, _, _ in _classified(lines)], columns=["file_id", "st"])
    got = {r["file_id"]: r for r in jobs.load_audit(spark, path).collect()}
    assert set(got) == set(files.file_id)
    for f in files.itertuples(index=False):
        mine = ref[ref.file_id == f.file_id].st
        r = got[f.file_id]
        assert (r["landed_lines"], r["skipped_lines"], r["valid_records"], r["rejected_lines"]) == (
            len(mine), (mine == "skipped").sum(), (mine == "accepted").sum(), (mine == "rejected").sum())
        declared = None if pd.isna(f.declared_lines) else int(f.declared_lines)
        assert r["declared_match"] == (None if declared is None else declared == len(mine))


def _governing(lines, files):
    """Last change per id by (period, file_name, line_no), from the plain-Python scanner."""
    manifest = {f.file_id: (f.period, f.file_name) for f in files.itertuples(index=False)}
    best = {}
    for f, n, _, st, _, rec in _classified(lines):
        if st != "accepted" or f not in manifest or rec[15] not in ("A", "C", "D"):
            continue
        key = (*manifest[f], n)
        if rec[0] not in best or key > best[rec[0]][0]:
            best[rec[0]] = (key, rec)
    return best


@pytest.mark.parametrize("folder", FOLDERS)
def test_monthly_change_merge(spark, folder):
    path, lines, files = _tables(folder)
    best = _governing(lines, files)
    sales = pd.read_parquet(os.path.join(path, "property_sales.parquet"))
    kept = rows_of(sales[~sales.transaction_id.isin(best)])
    added = [tuple(rec) for _, rec in best.values() if rec[15] in ("A", "C")]
    expected = rows_of(pd.DataFrame(kept + added))
    got = rows_of(jobs.monthly_change_merge(spark, path).toPandas())
    assert _sorted(got) == _sorted(expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_late_record_profile(spark, folder):
    path, lines, files = _tables(folder)
    manifest = {f.file_id: (f.period, f.file_name) for f in files.itertuples(index=False)}
    seen, counts = set(), {}
    for f, n, _, st, _, rec in _classified(lines):
        if st != "accepted" or f not in manifest or rec[15] != "A":
            continue
        period, name = manifest[f]
        if (name, n) in seen:
            continue
        seen.add((name, n))
        date = rec[2]
        lag = None if date is None else (int(period[:4]) * 12 + int(period[5:7])) - (date.year * 12 + date.month)
        counts[lag] = counts.get(lag, 0) + 1
    got = {r["lag_months"]: r["records"] for r in jobs.late_record_profile(spark, path).collect()}
    assert got == counts


def test_parser_on_made_up_lines(spark):
    # made-up change lines, one per rule
    raw = [
        "", "\r", "transaction_id,price",
        '"{A}","100","2024-01-02 00:00","AB1 2CD","D","N","F","1","","ST","","T","D","C","A","A"\r',
        '"{B}","","","","D","N","F","THE ""OLD"" MILL, X","","ST","","T","D","C","A","A"',
        '"{C}","£1,000","2024-01-02 00:00","AB1 2CD","D","N","F","1","","ST","","T","D","C","A","A"',
        '"{D}","100","2024-02-30 00:00","AB1 2CD","D","N","F","1","","ST","","T","D","C","A","A"',
        '"{E}","100","2024-01-02 00:00","AB1 2CD","D","YES","F","1","","ST","","T","D","C","A","A"',
        '"{F}","100","2024-01-02 00:00","AB1 2CD","D","N","F","1","","ST","","T","D","C","A"',
        '"{G}","100","2024-01-02 00:00","AB1 2CD","D","N","F","THE ""OLD',
    ]
    df = spark.createDataFrame([(1, i, line) for i, line in enumerate(raw)],
                               "file_id long, line_no long, line string")
    reasons = {r["line_no"]: r["reason"] for r in line_rejects(df).collect()}
    assert reasons == {5: "bad_price", 6: "bad_date", 7: "bad_code", 8: "field_count",
                       9: "unclosed_quote"}
    parsed = {r["transaction_id"]: r for r in parsed_records(df).collect()}
    assert set(parsed) == {"{A}", "{B}"}
    assert parsed["{B}"]["paon"] == 'THE "OLD" MILL, X'
    assert parsed["{B}"]["price"] is None and parsed["{B}"]["postcode"] == ""


@pytest.mark.parametrize("folder", FOLDERS)
def test_merge_is_idempotent(spark, folder):
    from landledger.plans.changes import merge_monthly_changes
    from landledger.sources.tables import read_change_files, read_change_lines, read_sales
    path, _, _ = _tables(folder)
    lines, files = read_change_lines(spark, path), read_change_files(spark, path)
    once = merge_monthly_changes(read_sales(spark, path), lines, files)
    twice = merge_monthly_changes(once, lines, files)
    assert _sorted(rows_of(once.toPandas())) == _sorted(rows_of(twice.toPandas()))
