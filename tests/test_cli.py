"""The command-line runner."""

import os

from vendorscope.__main__ import CONFIGURABLE, PLAIN, main


def test_runs_a_job_to_parquet(spark, odd, scratch_dir):
    out = os.path.join(scratch_dir, "shortlist")
    main(["shortlist_by_score", "--data", odd, "--output", out, "--preset", "as_written", "--as-of", "2025-01-01T00:00:00"])
    written = spark.read.parquet(out)
    assert written.columns == ["unit_id", "item_id", "supplier_id", "supplier_rank", "recency", "inserted_at"]
    assert written.where("supplier_rank NOT IN (1.0, 2.0, 3.0)").count() == 0


def test_prints_a_plain_job(odd, capsys):
    main(["scope_summary", "--data", odd])
    assert "keyed_lines" in capsys.readouterr().out


def test_job_names_do_not_overlap():
    assert not set(CONFIGURABLE) & set(PLAIN)
