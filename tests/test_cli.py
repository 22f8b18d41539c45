"""The command line lists the jobs and runs one."""

from landledger import cli
from tests.support import data_dir


def test_job_names_cover_the_catalogue():
    names = cli.job_names()
    assert "district_top" in names and "insight_report" in names and "load_audit" in names


def test_run_writes_a_job_result(spark, tmp_path):
    out = str(tmp_path / "result")
    cli.main(["run", "tenure_summary", "--data", data_dir("sf0.001"), "--out", out])
    assert spark.read.parquet(out).count() > 0
