"""The command line lists every job and runs one."""

from __future__ import annotations

from geotrends.__main__ import available_jobs, main
from geotrends.plans.reference_sql import ALL


def test_every_job_with_reference_sql_is_listed():
    assert set(ALL) <= set(available_jobs())


def test_runs_a_job_into_a_new_folder(spark, sf0001, scratch):
    out = scratch + "/rows"
    main(["count_rows", sf0001, "--out", out])
    assert spark.read.parquet(out).first().row_count > 0
