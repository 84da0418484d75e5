"""Test that approximate profiles stay within their error bounds and audits report empty tables."""

import numpy as np
import pytest

from cohortspark.plans.audit import jobs
from cohortspark.plans.statements import load_statement
from tests.compare import assert_matches_sql, rows_of, run_sql
from tests.hospital import Hospital


def test_approx_quantiles_are_within_rank_tolerance(spark, large_data):
    exact_sql = """SELECT itemid, label, list(valuenum ORDER BY valuenum)
        FROM labevents LEFT JOIN d_items USING (itemid) WHERE isfinite(valuenum) GROUP BY ALL"""
    profiles = rows_of(jobs.approx_lab_quantiles(spark, large_data))
    exact_rows = rows_of(run_sql(exact_sql, large_data))
    for profile, (item_id, label, values) in zip(profiles, exact_rows, strict=True):
        n = len(values)
        rank_tolerance = 0.001 * len(values) + 1
        assert profile[:3] == (item_id, label, n)
        for quantile, estimate in zip(
            [0.01, 0.25, 0.5, 0.75, 0.99], profile[3:], strict=True
        ):
            ranks = 1 + np.flatnonzero(np.array(values) == estimate)
            assert np.abs(ranks - quantile * n).min() <= rank_tolerance


def test_approx_patient_counts_are_within_tolerance(spark, large_data):
    exact_sql = """SELECT itemid, year(charttime), count(*), count(DISTINCT subject_id)
        FROM labevents WHERE charttime IS NOT NULL GROUP BY ALL"""
    estimates = rows_of(jobs.approx_lab_patient_counts(spark, large_data))
    for estimate, exact in zip(
        estimates, rows_of(run_sql(exact_sql, large_data)), strict=True
    ):
        assert estimate[:3] == exact[:3]
        assert abs(estimate[3] - exact[3]) <= max(2, 0.05 * exact[3])


@pytest.mark.parametrize(
    "job", [jobs.source_column_check, jobs.source_key_check, jobs.source_join_coverage]
)
def test_source_checks_report_empty_tables(spark, tmp_path, job):
    source = Hospital().write(tmp_path)
    assert_matches_sql(job(spark, source), load_statement(job.__name__), source)
