"""Naive single-machine reference implementations of the statistics, to validate the Spark jobs."""

import math

import numpy as np
import pandas as pd

Z = 1.959963984540054


def fit_logit(df: pd.DataFrame, response: str, predictors) -> tuple[np.ndarray, ...]:
    """Fit a logit model by IRLS; return coefficients, standard errors and fitted probabilities."""
    x = np.column_stack([np.ones(len(df)), df[list(predictors)].to_numpy(float)])
    y = df[response].to_numpy(float)
    beta = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ beta))
        information = x.T @ (x * (p * (1 - p))[:, None])
        step = np.linalg.solve(information, x.T @ (y - p))
        if np.abs(x @ step).max() < 1e-11:
            return beta, np.sqrt(np.linalg.inv(information).diagonal()), p
        beta = beta + step
    raise ArithmeticError("no finite maximum")


def wald(log_ratio: float, std_error: float) -> tuple[float, ...]:
    ratio_and_ci = (math.exp(log_ratio + z * std_error) for z in (0, -Z, Z))
    return *ratio_and_ci, math.erfc(abs(log_ratio / std_error) / math.sqrt(2))


def fit_cox(
    df: pd.DataFrame, time: str, event: str, predictors, strata=()
) -> list[tuple]:
    """Fit a Cox model from the full risk set at each event time; return one row per predictor."""
    x, beta = df[list(predictors)].to_numpy(float), np.zeros(len(predictors))
    x = x - x.mean(axis=0)
    times = df[time].to_numpy()
    events = df[event].to_numpy() == 1
    groups = (
        df.assign(everyone=0)
        .groupby(["everyone", *strata], dropna=False)
        .ngroup()
        .values
    )
    event_counts = np.unique(
        np.column_stack([groups, times])[events], axis=0, return_counts=True
    )
    for _ in range(12):
        score, information = x[events].sum(axis=0), 0
        for (group, event_time), count in zip(*event_counts):
            at_risk = x[(groups == group) & (times >= event_time)]
            risks = np.exp(at_risk @ beta)
            score = score - count * np.average(at_risk, axis=0, weights=risks)
            information = information + count * np.cov(
                at_risk.T, aweights=risks, ddof=0
            )
        beta = beta + np.linalg.solve(information, score)
    std_errors = np.sqrt(np.linalg.inv(information).diagonal())
    return [
        (name, b, se, *wald(b, se), True)
        for name, b, se in zip(predictors, beta, std_errors)
    ]


def compute_history_weights(
    df: pd.DataFrame, unit: str, period: str, treatment: str, confounders
):
    """Add treatment history, propensity scores and stabilised inverse probability weights."""
    df = df.sort_values([unit, period])
    period_number = df.groupby(unit).cumcount() + 1
    history = {
        "previous_treatment": df.groupby(unit)[treatment].shift(fill_value=0),
        "is_first": period_number == 1,
        "log_number": np.log(period_number),
    }
    df = df.assign(**history)
    p_numer, pscore = (
        fit_logit(df, treatment, [*history, *extra])[2] for extra in ([], confounders)
    )
    df["ratio"] = np.where(
        df[treatment] == 1, p_numer / pscore, (1 - p_numer) / (1 - pscore)
    )
    return df.assign(pscore=pscore, weight=df.groupby(unit).ratio.cumprod())


def mantel_haenszel_odds_ratio(
    df: pd.DataFrame, unit: str, treatment: str, outcome: str, strata
) -> tuple:
    """Return the Mantel-Haenszel result row, with a numerical infinitesimal jackknife variance."""
    stratum = df.groupby(list(strata), dropna=False).ngroup().to_numpy()
    cell = 4 * stratum + (2 * df[treatment] + df[outcome]).to_numpy()
    weights = df.weight.to_numpy()
    unit_ids = df[unit].to_numpy()
    epsilon = 1e-4

    def log_odds_ratio(factors) -> float:
        d, c, b, a = (
            np.bincount(cell, weights * factors, 4 * stratum.max() + 4).reshape(-1, 4).T
        )
        return math.log(
            (a * d / (a + b + c + d)).sum() / (b * c / (a + b + c + d)).sum()
        )

    deltas = (epsilon * (unit_ids == unit_id) for unit_id in np.unique(unit_ids))
    influences = [
        (log_odds_ratio(1 + h) - log_odds_ratio(1 - h)) / (2 * epsilon) for h in deltas
    ]
    summary = len(influences), len(df), weights.mean(), weights.max()
    return *summary, *wald(log_odds_ratio(1), math.hypot(*influences))


def cells(df: pd.DataFrame, treatment: str = "beta_blocker") -> list[int]:
    return [
        int(((df[treatment] == t) & (df.aki == y)).sum())
        for t in (1, 0)
        for y in (1, 0)
    ]


def unadjusted_odds_ratio(a: int, b: int, c: int, d: int) -> tuple:
    if 0 in (a, b, c, d):
        return (None,) * 4
    return wald(math.log(a * d / (b * c)), math.sqrt(1 / a + 1 / b + 1 / c + 1 / d))


def adjusted_odds_ratio(df: pd.DataFrame, covariates) -> tuple:
    beta, std_errors, _ = fit_logit(df, "aki", ["beta_blocker", *covariates])
    return wald(beta[1], std_errors[1])


def find_nearest_controls(ids, treated, scores) -> dict[int, tuple[float, int]]:
    """Map each treated unit to the distance and id of its nearest control."""
    units = list(zip(ids, treated, scores))
    controls = [(unit, score) for unit, arm, score in units if arm == 0]
    return {
        unit: min(
            (abs(score - control_score), control) for control, control_score in controls
        )
        for unit, arm, score in units
        if arm == 1 and controls
    }


def match_within_caliper(ids, treated, scores, caliper: float) -> dict[int, int]:
    """Match units 1:1 within the caliper and map each matched unit to its partner's id."""
    nearest = find_nearest_controls(ids, treated, scores)
    partners = {}
    for control in {
        control for distance, control in nearest.values() if distance <= caliper
    }:
        _, closest = min(
            (distance, unit) for unit, (distance, c) in nearest.items() if c == control
        )
        partners |= {closest: control, control: closest}
    return partners


def matched(df: pd.DataFrame, predictors, treatment="beta_blocker", caliper=0.018):
    scored = df.assign(pscore=fit_logit(df, treatment, predictors)[2])
    partners = match_within_caliper(
        scored.stay_id, scored[treatment], scored.pscore, caliper
    )
    sample = scored[scored.stay_id.isin(partners)]
    return sample.assign(partner_id=sample.stay_id.map(partners))


def select_stepwise(
    df, outcome, forced, candidates, p_enter=0.1, p_remove=0.1
) -> list[tuple]:
    """Run stepwise selection, fitting every candidate model from scratch to full precision."""

    def compute_p_values(names):
        beta, std_errors, _ = fit_logit(df, outcome, [*forced, *names])
        offset = 1 + len(forced)
        return {
            v: wald(b, se)[3]
            for v, b, se in zip(names, beta[offset:], std_errors[offset:])
        }

    entered, removed, step = {}, {}, 0
    while step == 0 or step in (*entered.values(), *removed.values()):
        step += 1
        model = [v for v in entered if v not in removed]
        entry_p_values = {
            v: compute_p_values([*model, v])[v] for v in candidates if v not in entered
        }
        if min(entry_p_values.values(), default=1) < p_enter:
            entered[min(entry_p_values, key=entry_p_values.get)] = step
        model_p_values = compute_p_values([v for v in entered if v not in removed])
        if max(model_p_values.values(), default=0) > p_remove:
            removed[max(model_p_values, key=model_p_values.get)] = step
    selected = set(entered) - set(removed)
    return [(v, entered.get(v), removed.get(v), v in selected) for v in candidates]


def list_selected_by_entry(selection: list[tuple]) -> list[str]:
    return [
        row[0]
        for row in sorted((row for row in selection if row[3]), key=lambda row: row[1])
    ]


def smd(df: pd.DataFrame, variable: str, is_binary: bool) -> float | None:
    arms = [df[df.beta_blocker == arm][variable].dropna() for arm in (1, 0)]
    pooled_var = (
        sum(arm.mean() * (1 - arm.mean()) if is_binary else arm.var() for arm in arms)
        / 2
    )
    return (
        (arms[0].mean() - arms[1].mean()) / math.sqrt(pooled_var)
        if pooled_var > 0
        else None
    )
