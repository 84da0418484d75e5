"""Forward and backward selection of covariates by their Wald p-values.

All trial models in a step are warm-started from the current model, so their first iteration costs
the same as a single model's. Only trials that could still change the step's decisions are iterated
further.
"""

import logging
from collections.abc import Mapping, Sequence
from statistics import NormalDist
from typing import NamedTuple

from pyspark.sql import DataFrame

from cohortspark.operators.logistic import Design, Fit, Model
from cohortspark.session import create_small_dataframe

log = logging.getLogger(__name__)

# Relative tolerance within which absolute z values count as tied.
_TIE_TOLERANCE = 1e-9


class _StepDecision(NamedTuple):
    """One step's decision. It is final once ``too_rough``, the fits still to refine, is empty."""

    entering: str | None
    leaving: str | None
    result: Fit
    too_rough: list[Fit]


class Selection(NamedTuple):
    """The selection history and the final fitted model.

    ``course`` has one row per candidate: ``entered_round``, ``removed_round`` and ``selected``.
    """

    course: DataFrame
    fit: Fit


def select_stepwise(
    df: DataFrame,
    key: str,
    outcome: str,
    forced: Sequence[str],
    candidates: Sequence[str],
    p_enter: float = 0.10,
    p_remove: float = 0.10,
) -> Selection:
    """Run stepwise selection and fit the final model on the same cached design matrix.

    Each step adds the most significant candidate if its p-value is below ``p_enter``, breaking ties
    by list order. It then permanently removes the least significant included candidate if its
    p-value is above ``p_remove``, breaking ties by entry order. Trial models without a unique
    finite fit are skipped. The ``forced`` columns are included in every model.
    """
    z_enter, z_remove = (-NormalDist().inv_cdf(p / 2) for p in (p_enter, p_remove))
    entered: dict[str, int] = {}
    removed: dict[str, int] = {}
    unfittable: set[str] = set()
    warm_start: Mapping[str, float] = {}

    def decide(fits: list[Fit]) -> _StepDecision:
        return _decide_step(fits[0], fits[1:], len(forced), z_enter, z_remove)

    with Design(df, key, [outcome, *forced, *candidates]) as design:
        for step in range(1, 2 * len(candidates) + 1):
            current = (*forced, *(name for name in entered if name not in removed))
            eligible = [
                name
                for name in candidates
                if name not in entered and name not in unfittable
            ]
            models = [
                Model(outcome, current),
                *(Model(outcome, (*current, c)) for c in eligible),
            ]
            fits = design.fit(
                models, warm_start, too_rough=lambda interim: decide(interim).too_rough
            )
            to_add, to_remove, step_fit, _ = decide(fits)
            if to_add is None and to_remove is None:
                break
            if to_add is not None:
                log.info("Selection step %d adds %s.", step, to_add)
                entered[to_add] = step
            # Adding terms cannot fix collinearity or separation, so retry only after a removal.
            unfittable |= {
                name for name, trial in zip(eligible, fits[1:]) if not trial.unique
            }
            if to_remove is not None:
                log.info("Selection step %d removes %s.", step, to_remove)
                removed[to_remove] = step
                unfittable.clear()
            warm_start = step_fit.position
        final = Model(
            outcome, (*forced, *(name for name in entered if name not in removed))
        )
        (fit,) = design.fit([final], warm_start)

    selected = entered.keys() - removed.keys()
    rows = [
        (name, entered.get(name), removed.get(name), name in selected)
        for name in candidates
    ]
    schema = "variable string, entered_round int, removed_round int, selected boolean"
    return Selection(create_small_dataframe(df.sparkSession, rows, schema), fit)


def get_selected_variables(selection_df: DataFrame) -> list[str]:
    """Return the selected variables in order of entry."""
    rows = selection_df.filter("selected").select("entered_round", "variable").collect()
    return [variable for _, variable in sorted(rows)]


def _decide_step(
    current_fit: Fit, trials: list[Fit], n_forced: int, z_enter: float, z_remove: float
) -> _StepDecision:
    """Choose a predictor to add, then one to remove. Each trial adds one to the current model."""
    valid_trials = {
        trial.model.predictors[-1]: trial for trial in trials if trial.unique
    }
    entry_scores = {name: trial.strength(name) for name, trial in valid_trials.items()}
    to_add, entry_undecided = _find_best_above_threshold(entry_scores, z_enter)

    fit = valid_trials.get(to_add, current_fit)
    included = fit.model.predictors[n_forced:] if fit.unique else ()
    z_scores = {name: fit.strength(name) for name in included}
    removal_scores = {name: (-z, error) for name, (z, error) in z_scores.items()}
    to_remove, removal_undecided = _find_best_above_threshold(removal_scores, -z_remove)
    to_refine = [valid_trials[name] for name in entry_undecided] + (
        [fit] if removal_undecided else []
    )
    return _StepDecision(to_add, to_remove, fit, to_refine)


def _find_best_above_threshold(
    scores: Mapping[str, tuple[float, float]], threshold: float
) -> tuple[str | None, list[str]]:
    """Return the first name with the highest score, if that score is above the threshold.

    Each score is paired with an error bound. If the bounds make the result ambiguous, also return
    the names whose scores must be refined.
    """
    cutoff = max(
        [
            threshold,
            *(
                score - error - _TIE_TOLERANCE * abs(score)
                for score, error in scores.values()
            ),
        ]
    )
    candidates = [
        name for name, (score, error) in scores.items() if score + error >= cutoff
    ]
    if len(candidates) == 1 and cutoff > threshold:
        return candidates[0], []
    return next(iter(candidates), None), [
        name for name in candidates if scores[name][1]
    ]
