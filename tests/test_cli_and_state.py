"""The command line and the empty states of a stream's table."""

from __future__ import annotations

from yieldwatch.__main__ import jobs, main
from yieldwatch.streaming import jobs as stream_jobs
from yieldwatch.streaming.changelog import compact, current_table


def test_every_job_is_listed(capsys):
    assert main(["--list"]) == 0
    listed = {line.split()[0] for line in capsys.readouterr().out.splitlines()}
    assert {"low_revenue_alert", "traffic_report", "profile_tables", "streaming_request_totals"} <= listed
    assert listed == set(jobs())


def test_cli_writes_a_job_result(spark, small_dir, tmp_path):
    out = str(tmp_path / "alert")
    assert main(["low_revenue_alert", small_dir, "--day", "2024-01-15", "--out", out, "--format", "parquet"]) == 0
    assert spark.read.parquet(out).columns == ["site_id", "domain", "cost", "revenue"]


def test_a_stream_without_batches_has_an_empty_table(spark, tmp_path):
    keys = ["site_id", "date", "domain"]
    table = current_table(spark, str(tmp_path), "request_totals", keys, stream_jobs.REQUEST_TOTALS)
    assert table.count() == 0 and table.columns == stream_jobs.REQUEST_TOTALS.names
    assert compact(spark, str(tmp_path), "request_totals", keys, stream_jobs.REQUEST_TOTALS) is None
