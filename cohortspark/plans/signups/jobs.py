"""Study whether a click in the first day after signup is associated with a later serious error.

Each signup in the ``events`` table is a unit of analysis, observed for 12 + ``k`` hours, where
``k`` comes from its JSON properties. The study uses the same design and operators as the clinical
study, so it serves as the reference example for adding a new domain.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.functions.times import start_of_day, add_hours
from cohortspark.operators.crowding import KeySkew
from cohortspark.operators.event_windows import TimeWindow, window_contributions
from cohortspark.operators.exclusions import apply_exclusions, attrition
from cohortspark.operators.measures import (
    PartialAggregates,
    Measures,
    min_measure,
    merged,
    any_measure,
    total,
)
from cohortspark.operators.odds import odds_ratios
from cohortspark.sources.scratch import materialise
from cohortspark.sources.tables import Source, Sources

_BASELINE_HOURS = 24
_BASE_OBSERVATION_HOURS = 12

# Exceeds the calendar range, but is small enough to avoid overflow in timestamp arithmetic.
_UNBOUNDED_HOURS = 100_000_000

_UNIT_COLUMNS = ["event_id", "user_id", "started", "hours"]
_SERIOUS_ERROR = "event_type = 'error' AND value >= 25"

# The exclusion rules, in the order in which the funnel applies them.
_EXCLUSIONS = {
    "too_short": f"hours < {_BASELINE_HOURS}",
    "no_baseline_value": "first_value IS NULL",
    "low_baseline_value": "first_value.value < 5",
    "large_early_purchase": "large_purchase = 1",
    "early_error": "baseline_error = 1",
    "early_deadline": "deadline_in_baseline",
    "not_followed_up": "event IS NULL",
}


def _get_distinct_signups(event_log: DataFrame) -> DataFrame:
    """Deduplicate signups, recording each one's occurrence count in ``copies``."""
    # The JSON parser ignores trailing content. To detect it, wrap the text in an array followed by
    # its MD5 hash: the hash is the second element only if the text is exactly one JSON value.
    parsed = """try_parse_json('[' || props || ',"' || md5(props) || '"]')"""
    is_integer = """try_variant_get(parsed, '$[1]', 'string') = md5(props)
        AND schema_of_variant(try_variant_get(parsed, '$[0].k')) != 'STRING'
        AND k RLIKE '^-?[0-9]+$'"""
    clamped_k = (
        f"bigint(least(greatest(double(k), -{_UNBOUNDED_HOURS}), {_UNBOUNDED_HOURS}))"
    )
    hours = f"IF({is_integer}, {_BASE_OBSERVATION_HOURS} + {clamped_k}, NULL)"
    return (
        event_log.filter("event_type = 'signup'")
        .withColumns({"parsed": F.expr(parsed), "k": F.get_json_object("props", "$.k")})
        .selectExpr("event_id", "user_id", "ts AS started", f"{hours} AS hours")
        .groupBy(*_UNIT_COLUMNS)
        .agg(F.count("*").alias("copies"))
    )


def _build_flagged_signups(spark: SparkSession, source: Source) -> DataFrame:
    """Return signups with their exclusion flags and the ``treated`` and ``event`` columns."""
    event_log = Sources.of(spark, source).read("events")
    signups = materialise(_get_distinct_signups(event_log))
    events = event_log.selectExpr(
        "user_id", "ts", "event_type", "nanvl(value, NULL) AS value"
    )
    user_skew = KeySkew.among(signups, "user_id")

    def aggregate(window: TimeWindow, measures: Measures) -> PartialAggregates:
        return window_contributions(
            signups,
            events,
            measures,
            unit=_UNIT_COLUMNS,
            on=user_skew,
            time="ts",
            window=window,
        )

    baseline = TimeWindow.first_hours("started", _BASELINE_HOURS)
    follow_up = TimeWindow.after(baseline.end, add_hours("started", F.col("hours")))
    has_value = "event_type IN ('view', 'purchase') AND value > 0"
    baseline_aggs = {
        "first_value": min_measure(F.expr(f"IF({has_value}, struct(ts, value), NULL)")),
        "large_purchase": any_measure(
            F.expr("event_type = 'purchase' AND value > 150")
        ),
        "baseline_error": any_measure(F.expr(_SERIOUS_ERROR)),
        "treated": any_measure(F.expr("event_type = 'click'")),
    }
    follow_up_aggs = {"event": any_measure(F.expr(_SERIOUS_ERROR))}
    deadline = start_of_day(F.expr("date_add(date(started), int(pmod(event_id, 40)))"))
    all_signups = PartialAggregates.of(
        signups, _UNIT_COLUMNS, {"copies": total("copies")}
    )
    return (
        merged(
            all_signups,
            aggregate(baseline, baseline_aggs),
            aggregate(follow_up, follow_up_aggs),
        )
        .withColumn("deadline_in_baseline", baseline.contains(deadline))
        .withColumns({name: F.expr(rule) for name, rule in _EXCLUSIONS.items()})
    )


def signup_study_funnel(spark: SparkSession, source: Source) -> DataFrame:
    """Count the signups remaining after each exclusion rule is applied in order."""
    return attrition(
        _build_flagged_signups(spark, source), list(_EXCLUSIONS), weight="copies"
    )


def signup_study_odds_ratio(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the odds ratio of a later error given an early click, among eligible signups."""
    eligible = apply_exclusions(
        _build_flagged_signups(spark, source), list(_EXCLUSIONS)
    )
    return odds_ratios(eligible, "treated", "event", weight="copies")
