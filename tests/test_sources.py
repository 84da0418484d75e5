from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from cohortspark.plans.analysis.jobs import analysis_frame
from cohortspark.plans.audit.jobs import source_column_check
from cohortspark.plans.cohort.jobs import build_study_tables, eligible_stays
from cohortspark.plans.statements import load_statement
from cohortspark.sources.schemas import HOSPITAL_SCHEMAS, get_study_columns
from cohortspark.sources.scratch import new_scratch_path, get_checkpoint_dir
from cohortspark.sources.split_layout import FIRST_DAY_TABLES, from_split_tables
from cohortspark.sources.tables import SchemaError, Sources
from tests.compare import assert_matches_sql
from tests.hospital import Hospital


@pytest.fixture(scope="module")
def tables(spark, tiny_data):
    sources = Sources.from_folder(spark, tiny_data)
    return {name: sources.read(name) for name in HOSPITAL_SCHEMAS}


def test_schema_error_reports_all_violations_before_any_write(spark, tables, tmp_path):
    invalid_tables = tables | {
        "charlson": None,
        "prescriptions": tables["prescriptions"].drop("drug"),
        "kdigo_stages": tables["kdigo_stages"].withColumn(
            "charttime", F.current_timestamp()
        ),
    }
    for job, args in [(source_column_check, []), (build_study_tables, [str(tmp_path)])]:
        with pytest.raises(SchemaError) as exc_info:
            job(spark, Sources.from_frames(spark, invalid_tables), *args)
        assert "table charlson is absent" in str(exc_info.value)
        assert "column prescriptions.drug is absent" in str(exc_info.value)
        assert "kdigo_stages.charttime is timestamp, not timestamp_ntz" in str(
            exc_info.value
        )
    assert not any(tmp_path.iterdir())


def test_missing_file_is_reported_as_missing_table(spark, tmp_path):
    with pytest.raises(SchemaError, match="table icustay_detail is absent"):
        eligible_stays(spark, str(tmp_path))


def test_schema_validation_does_not_require_unused_columns(spark, tables):
    pruned_tables = tables | {
        "labevents": tables["labevents"].drop("comments", "storetime")
    }
    Sources.from_frames(spark, pruned_tables).check(get_study_columns(HOSPITAL_SCHEMAS))


def test_source_version_changes_only_when_files_change(spark, tmp_path):
    hospital = Hospital()
    path = hospital.write(tmp_path)
    first, second = (
        Sources.from_folder(spark, path).version(["sepsis3", "none"]) for _ in "12"
    )
    hospital.stay(1)
    hospital.write(tmp_path)
    assert first == second != Sources.from_folder(spark, path).version(["sepsis3"])


def test_supports_catalog_tables_and_orc_files(spark, tables, tiny_data, tmp_path):
    spark.sql(f"CREATE DATABASE hospital LOCATION '{tmp_path}/catalog'")
    for name in ("icustay_detail", "sepsis3"):
        tables[name].write.saveAsTable(f"hospital.{name}")
        tables[name].write.orc(f"{tmp_path}/{name}.orc")
    catalog = Sources.from_catalog(spark, "hospital")
    for sources in (catalog, Sources.from_folder(spark, str(tmp_path), "orc")):
        assert_matches_sql(
            eligible_stays(spark, sources), load_statement("eligible_stays"), tiny_data
        )
    assert catalog.version(["sepsis3"]) != catalog.version(["sepsis3"])


def test_split_table_layout_produces_same_analysis_frame(spark, tables, tiny_data):
    split_tables = dict(tables)
    summary = split_tables.pop("first_day_summary")
    support = split_tables.pop("organ_support")
    codes = split_tables.pop("icd_codes")
    items = split_tables.pop("d_items")
    rdw_labs = tables["labevents"].join(items.filter("lower(label) = 'rdw'"), "itemid")
    split_tables |= {
        name: summary.select("stay_id", *c) for name, c in FIRST_DAY_TABLES.items()
    }
    split_tables |= {
        "rrt": support.selectExpr("stay_id", "charttime", "bigint(dialysis_active)"),
        "ventilation": support.withColumnRenamed("charttime", "starttime"),
        "diagnoses_icd": codes.filter("code_kind = 'diagnosis'").select(
            "hadm_id", "icd_code"
        ),
        "procedures_icd": codes.filter("code_kind = 'procedure'").drop("code_kind"),
        "d_labitems": items.filter("linksto = 'labevents'").drop("linksto"),
        "d_items": items.filter("linksto = 'inputevents'").drop("linksto"),
        "complete_blood_count": rdw_labs.selectExpr(
            "subject_id", "charttime", "valuenum AS rdw"
        ),
    }
    assert len(split_tables) == 21
    sources = from_split_tables(Sources.from_frames(spark, split_tables))
    assert_matches_sql(
        analysis_frame(spark, sources), load_statement("analysis_frame"), tiny_data
    )


def make_fake_cluster_session(conf: dict):
    """Return a minimal stub of a SparkSession running on a cluster."""
    context = SimpleNamespace(master="yarn", folder=None)
    context.getCheckpointDir = lambda: context.folder
    context.setCheckpointDir = lambda path: setattr(context, "folder", path)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_cluster_uses_shared_checkpoint_dir_without_local_fallback():
    session = make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
    assert new_scratch_path(session, "tables").startswith("hdfs:///shared/tables-")
    assert session.sparkContext.folder == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_fake_cluster_session({}))
