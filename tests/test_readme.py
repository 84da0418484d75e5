"""Tests that the README examples run and that its list of jobs is complete."""

import re
from pathlib import Path

from cohortspark.cli import JOBS
from cohortspark.plans.spec import StudySpec

README = (Path(__file__).parents[1] / "README.md").read_text()


def blocks(language: str) -> list[str]:
    return re.findall(rf"```{language}\n(.*?)```", README, re.DOTALL)


def test_every_job_is_documented():
    assert [name for name in JOBS if f"`{name}`" not in README] == []


def test_example_settings_are_valid():
    assert StudySpec.from_json(blocks("json")[0]).cohort.landmark_hours == 48


def test_operator_example_runs(spark):
    accounts = spark.range(600).selectExpr(
        "id AS account_id",
        "id AS customer_id",
        "TIMESTAMP_NTZ '2024-01-01' AS opened_at",
        "id % 53 AS age",
        "hash(id) % 1000 AS balance",
        "int(id % 5 < 2) AS churned",
    )
    contacts = accounts.selectExpr(
        "customer_id",
        "opened_at AS contacted_at",
        "IF(age % 3 = 0, 'phone', 'mail') AS channel",
    )
    namespace = {"accounts": accounts, "contacts": contacts}
    exec(blocks("python")[-1], namespace)
    assert namespace["effect"].first().odds_ratio > 0
