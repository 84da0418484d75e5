from cohortspark.plans.signups.jobs import signup_study_funnel
from cohortspark.plans.statements import load_statement
from tests.compare import assert_matches_sql
from tests.hospital import ADMISSION_TIME, EDGE_CASE_PROPS, Hospital


def test_length_is_parsed_only_from_integer_in_single_valid_json_object(
    spark, tmp_path
):
    hospital = Hospital()
    for i, props in enumerate(EDGE_CASE_PROPS):
        hospital.add("events", i, ADMISSION_TIME, i, "signup", 1.0, props)
    source = hospital.write(tmp_path)
    funnel = signup_study_funnel(spark, source).toArrow()
    # Three rows remain: a valid object with another field first, and the two positive integers
    # that overflow 64 bits.
    assert {"step": 1, "n_remaining": 3} in funnel.to_pylist()
    assert_matches_sql(funnel, load_statement("signup_study_funnel"), source)
