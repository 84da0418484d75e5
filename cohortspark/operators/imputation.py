"""Chained random forest imputation (Stekhoven and Bühlmann, 2012).

Missing values are initialised to the column mean. Each iteration predicts every incomplete variable
in turn from all the others, using one forest trained on all rows where it was observed. Its imputed
values are updated before the next variable's forest is trained.

Rows are binned and packed into blocks once; after that, only histograms and trees are transferred.
Their size doubles with each tree level, so deeper trees are trained by ``deep_forests`` instead.
"""

import logging
import math
import sys
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortspark.functions.values import quoted, string_array_literal
from cohortspark.operators import forests, trees
from cohortspark.operators.deep_forests import forest_predictions
from cohortspark.operators.measures import total
from cohortspark.operators.ordered import with_running_aggregates
from cohortspark.session import run_together
from cohortspark.sources.scratch import checkpoint, scratch_scope

log = logging.getLogger(__name__)

# Pickle these modules by value so the executors don't need the package installed.
for _module in (trees, forests, sys.modules[__name__]):
    cloudpickle.register_pickle_by_value(_module)

_MAX_PARTITIONS = 20_000
_BLOCKS_PER_TASK = 4

# Up to this depth, trees are complete and split on fixed bin boundaries.
_MAX_SHALLOW_DEPTH = 8

# Tasks reapply all pending forests whenever a new one is trained. A checkpoint rewrites every row,
# so defer it until the number of recomputed values reaches the row count, or this many are pending.
_FORESTS_PER_CHECKPOINT = 32

# With 32-bit targets, sums over this many rows are still exact in double precision.
_MAX_BLOCK_ROWS = 1_000_000

_STATE_SCHEMA = (
    "crew int, hashes binary, bins binary, gaps binary, fills binary, change double"
)


@dataclass(frozen=True)
class ForestSettings:
    """Hyperparameters and stopping criteria for random forest imputation.

    Iteration stops once the mean squared change in imputed values, normalised by variance, is below
    ``tolerance``. ``block_rows`` is the number of rows a task processes at a time and never affects
    the result. With ``max_depth=None`` and ``min_leaf=1``, trees are fully grown.
    """

    trees: int = 100
    max_sweeps: int = 10
    seed: int = 42
    max_depth: int | None = 6
    min_leaf: int = 5
    tolerance: float = 0.02
    block_rows: int = 100_000

    def __post_init__(self):
        for name in ("trees", "max_sweeps", "max_depth", "min_leaf", "block_rows"):
            if getattr(self, name) is not None and getattr(self, name) < 1:
                raise ValueError(f"The forest setting {name} must be at least 1.")
        if self.block_rows > _MAX_BLOCK_ROWS:
            raise ValueError(
                f"The forest setting block_rows must be at most {_MAX_BLOCK_ROWS}."
            )


def impute_by_forests(
    df: DataFrame,
    key: str,
    variables: Sequence[str],
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Impute nulls in each of ``variables`` from the others, casting imputed columns to double.

    Observed values and all other columns are unchanged, and an all-null variable stays null. The
    result depends only on the data and settings, not on row order or partitioning.
    """
    profiles = _profile_variables(df, variables)
    target_indices = {
        name: idx for idx, name in enumerate(profiles) if profiles[name].n_missing
    }
    if not target_indices:
        return df
    if (settings.max_depth or math.inf) > _MAX_SHALLOW_DEPTH:
        imputed_df = _impute_with_deep_trees(df, key, profiles, settings)
    else:
        imputed_df = _impute_with_shallow_trees(
            df, key, _with_bins(df, profiles), settings
        )
    imputed_cols = {
        name: F.expr(f"coalesce(double({quoted(name)}), _fills[{idx}])")
        for name, idx in target_indices.items()
    }
    return (
        df.join(imputed_df, key, "left")
        .withColumns(imputed_cols)
        .select(*map(quoted, df.columns))
    )


def holdout_error(
    df: DataFrame,
    key: str,
    variables: Sequence[str],
    holdout_masks: Mapping[str, Column],
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Compare the RMSE of forest imputation and mean imputation on held-out values.

    ``holdout_masks`` maps a subset of the variables to conditions selecting the rows to mask. The
    result has one row per variable with at least one held-out value.
    """
    targets = list(holdout_masks)
    held_out = F.array(
        *(F.when(holdout_masks[name], F.col(name)) for name in targets)
    ).cast("array<double>")
    masked_df = df.withColumn("_hidden", held_out).withColumns(
        {
            v: F.expr(f"IF(_hidden[{i}] IS NULL, {quoted(v)}, NULL)")
            for i, v in enumerate(targets)
        }
    )
    array_expr = f"CAST(array({', '.join(map(quoted, targets))}) AS array<double>)"
    masked_df = masked_df.selectExpr("*", f"{array_expr} AS _seen")
    long_df = impute_by_forests(masked_df, key, variables, settings).selectExpr(
        f"inline(arrays_zip({string_array_literal(targets)}, _hidden, _seen, {array_expr}))"
        " AS (variable, hidden, seen, filled)"
    )
    errors_df = long_df.groupBy("variable").agg(
        F.expr("count(hidden) AS n_hidden"),
        F.expr("sqrt(var_pop(hidden) + pow(avg(hidden) - avg(seen), 2)) AS rmse_mean"),
        F.expr("sqrt(avg(pow(hidden - filled, 2))) AS rmse_forest"),
    )
    return errors_df.filter("n_hidden > 0")


@dataclass(frozen=True)
class _VariableProfile:
    n: int
    n_missing: int
    mean: float
    variance: float
    low: float
    high: float
    bins: np.ndarray | None = None
    borders: np.ndarray | None = None

    @property
    def start(self) -> float:
        """The initial imputed value: the mean, rounded to be independent of summation order."""
        return min(max(float(f"{self.mean:.9g}"), self.low), self.high)

    @property
    def unit(self) -> float:
        """The quantisation step for targets, chosen so that their sum fits in 64 bits."""
        return (self.high - self.low) / 2 ** min(32, 62 - self.n.bit_length()) or 1.0

    def binned(self, values: np.ndarray) -> np.ndarray:
        """Map values to the nearest non-empty bin, so a flag imputed as 0.1 is treated as 0."""
        return self.bins[np.searchsorted(self.borders, values)].astype(np.uint8)


def _cells(df: DataFrame, variables: Sequence[str]) -> DataFrame:
    array_expr = f"CAST(array({', '.join(f'double({quoted(v)})' for v in variables)}) AS array<double>)"
    return df.selectExpr(f"posexplode({array_expr}) AS (place, x)")


def _profile_variables(
    df: DataFrame, variables: Sequence[str]
) -> dict[str, _VariableProfile]:
    """Compute summary statistics for each variable with at least one non-null value."""
    agg_exprs = (
        "count(x)",
        "count_if(x IS NULL)",
        "avg(x)",
        "var_pop(x)",
        "min(x)",
        "max(x)",
    )
    rows = sorted(
        _cells(df, variables).groupBy("place").agg(*map(F.expr, agg_exprs)).collect()
    )
    profiles = {variables[idx]: _VariableProfile(*stats) for idx, *stats in rows}
    return {name: profile for name, profile in profiles.items() if profile.n}


def _with_bins(
    df: DataFrame, profiles: Mapping[str, _VariableProfile]
) -> dict[str, _VariableProfile]:
    """Add quantile bins for tree splits to each profile, using exact ranks of all observed values.

    Values are binned by midrank so that a rare flag keeps its own bin.
    """
    counts_df = (
        _cells(df, list(profiles)).filter("x IS NOT NULL").groupBy("place", "x").count()
    )
    ranked_df = with_running_aggregates(
        counts_df, "x", by=["place"], up_to={"at_most": total("count")}
    )
    n = F.lit([float(profile.n) for profile in profiles.values()])[F.col("place")]
    by_bin = ranked_df.groupBy(
        "place", F.floor(F.expr("at_most - count / 2") / n * trees.BINS)
    )
    bin_ranges = np.array(sorted(by_bin.agg(F.min("x"), F.max("x")).collect()))
    binned_profiles = {}
    for idx, (name, profile) in enumerate(profiles.items()):
        _, bin_ids, bin_min, bin_max = bin_ranges[bin_ranges[:, 0] == idx].T
        binned_profiles[name] = replace(
            profile, bins=bin_ids, borders=bin_max[:-1] / 2 + bin_min[1:] / 2
        )
    return binned_profiles


def _iterate_until_converged(
    state: DataFrame,
    run_iteration: Callable[[DataFrame], DataFrame],
    total_change_expr: Column,
    profiles: list[_VariableProfile],
    settings: ForestSettings,
) -> DataFrame:
    """Iterate until the change is below tolerance or stops decreasing, up to ``max_sweeps`` times.

    ``total_change_expr`` sums the squared changes in imputed values over all iterations so far.
    """
    n_missing = sum(p.n_missing for p in profiles)
    cumulative_change = 0.0
    previous_change = math.inf
    # A single variable has no predictors, so it stays mean-imputed.
    for iteration in range(1, settings.max_sweeps + 1 if len(profiles) > 1 else 0):
        state = run_iteration(state)
        change = state.agg(total_change_expr).first()[0] / n_missing - cumulative_change
        log.info(
            "Imputation sweep %d moved the fills by %.4f variances.", iteration, change
        )
        if change < settings.tolerance or change >= previous_change:
            break
        cumulative_change = cumulative_change + change
        previous_change = change
    return state


def _order_by_missing_count(profiles: list[_VariableProfile]) -> list[int]:
    missing_counts = {idx: p.n_missing for idx, p in enumerate(profiles) if p.n_missing}
    return sorted(missing_counts, key=missing_counts.get)


def _impute_with_deep_trees(
    df: DataFrame,
    key: str,
    profiles_by_name: Mapping[str, _VariableProfile],
    settings: ForestSettings,
) -> DataFrame:
    """Return each row's key and a ``_fills`` array with one element per variable."""
    profiles = list(profiles_by_name.values())
    names = [f"x{idx}" for idx in range(len(profiles_by_name))]
    param_names = ("trees", "seed", "max_depth", "min_leaf", "block_rows")
    predict = partial(
        forest_predictions, **{name: getattr(settings, name) for name in param_names}
    )

    def run_iteration(state: DataFrame) -> DataFrame:
        for idx in _order_by_missing_count(profiles):
            target = names[idx]
            predictors = names[:idx] + names[idx + 1 :]
            imputed = F.coalesce("observed", "prediction")
            change = F.col("change") + (imputed - F.col(target)) ** 2 / (
                profiles[idx].variance or 1.0
            )
            with scratch_scope(df.sparkSession):
                joined_df = state.join(
                    predict(state, "key", f"seen_{target}", predictors), "key"
                )
                state = checkpoint(
                    joined_df.withColumns({target: imputed, "change": change})[
                        state.columns
                    ]
                )
        return state

    observed = [F.expr(f"double({quoted(name)})") for name in profiles_by_name]
    initial_df = df.select(
        F.col(quoted(key)).alias("key"),
        F.lit(0.0).alias("change"),
        *(value.alias(f"seen_{name}") for value, name in zip(observed, names)),
        *(
            F.coalesce(x, F.lit(p.start)).alias(name)
            for x, p, name in zip(observed, profiles, names)
        ),
    )
    state = _iterate_until_converged(
        checkpoint(initial_df), run_iteration, F.sum("change"), profiles, settings
    )
    return state.select(F.col("key").alias(key), F.array(*names).alias("_fills"))


def _impute_with_shallow_trees(
    df: DataFrame,
    key: str,
    profiles_by_name: Mapping[str, _VariableProfile],
    settings: ForestSettings,
) -> DataFrame:
    """Return each incomplete row's key and a ``_fills`` array with one element per variable."""
    profiles = list(profiles_by_name.values())
    n_blocks = math.ceil((profiles[0].n + profiles[0].n_missing) / settings.block_rows)
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    if 2 * n_blocks > n_cores:
        # Every task sends histograms for all trees, so use one evenly loaded task per core.
        n_blocks = math.ceil(n_blocks / n_cores) * n_cores if n_blocks > 1 else 1
    n_tree_groups = min(max(n_cores // n_blocks, 1), settings.trees)
    n_tasks = n_cores * math.ceil(n_blocks / (n_cores * _BLOCKS_PER_TASK))
    layout = (
        n_blocks,
        n_tree_groups,
        min(n_blocks * n_tree_groups, n_tasks, _MAX_PARTITIONS),
    )
    trainer = forests.ForestTrainer(
        *layout, settings.trees, settings.max_depth, settings.min_leaf
    )
    blocks = checkpoint(_packed(df, key, profiles_by_name, trainer, settings.seed))
    run_iteration = partial(_run_imputation_pass, profiles=profiles, trainer=trainer)
    blocks = _iterate_until_converged(
        blocks,
        run_iteration,
        F.expr("sum(IF(crew = 0, change, 0))"),
        profiles,
        settings,
    )

    def unpack_blocks(batches):
        for batch in batches:
            for keys, state in zip(
                batch["keys"], batch.drop_columns("keys").to_pylist()
            ):
                imputed = _ImputationBlock(state, profiles).fills_by_unit()
                offsets = np.arange(len(imputed) + 1) * len(profiles)
                imputed_lists = pa.ListArray.from_arrays(offsets, imputed.ravel())
                yield pa.record_batch([keys.values, imputed_lists], [key, "_fills"])

    schema = f"{quoted(key)} {dict(df.dtypes)[key]}, _fills array<double>"
    return blocks.filter("crew = 0").drop("targets").mapInArrow(unpack_blocks, schema)


def _packed(
    df: DataFrame,
    key: str,
    profiles_by_name: Mapping[str, _VariableProfile],
    trainer: forests.ForestTrainer,
    seed: int,
) -> DataFrame:
    """Pack the input into one row per block and tree group (the ``crew`` column).

    Each row holds the serialised ``_ImputationBlock``, the observed ``targets`` and the ``keys`` of
    rows with missing values.
    """

    def pack_block(rows: pa.Table) -> pa.Table:
        values = np.stack(
            [rows[f"x{idx}"].to_numpy() for idx in range(len(profiles_by_name))]
        )
        missing_mask = np.isnan(values)
        columns = list(zip(profiles_by_name.values(), values))
        targets = [
            (
                np.rint((x[~np.isnan(x)] - p.low) / p.unit).tobytes()
                if p.n_missing
                else b""
            )
            for p, x in columns
        ]
        for profile, x in columns:
            x[np.isnan(x)] = profile.start
        state = {
            "crew": pa.array([0], pa.int32()),
            "hashes": [rows["hash"].to_numpy().tobytes()],
            "bins": [np.stack([profile.binned(x) for profile, x in columns]).tobytes()],
            "gaps": [np.packbits(missing_mask).tobytes()],
            "fills": [values[missing_mask].tobytes()],
            "change": [0.0],
        }
        keys = rows["key"].filter(missing_mask.any(axis=0)).combine_chunks()
        key_list = pa.ListArray.from_arrays([0, len(keys)], keys)
        return pa.table(state | {"targets": [targets], "keys": key_list})

    hashed_df = df.selectExpr(
        f"{quoted(key)} AS key",
        f"xxhash64({quoted(key)}, {seed:d}) AS hash",
        *(
            f"double({quoted(name)}) AS x{idx}"
            for idx, name in enumerate(profiles_by_name)
        ),
    )
    schema = (
        f"{_STATE_SCHEMA}, targets array<binary>, keys array<{dict(df.dtypes)[key]}>"
    )
    blocks = (
        hashed_df.withColumn("block", F.expr(f"int(pmod(hash, {trainer.n_blocks}))"))
        .repartitionById(min(trainer.n_blocks, trainer.partitions), "block")
        .groupBy("block")
        .applyInArrow(pack_block, schema)
    )
    if trainer.crews == 1:
        return blocks
    replicated_df = blocks.withColumn(
        "crew", F.explode(F.sequence(F.lit(0), F.lit(trainer.crews - 1)))
    )
    assigned_df = replicated_df.withColumn(
        "task", F.spark_partition_id() * trainer.crews + F.col("crew")
    )
    return assigned_df.repartitionById(trainer.partitions, "task").drop("task")


def _run_imputation_pass(
    blocks: DataFrame, profiles: list[_VariableProfile], trainer: forests.ForestTrainer
) -> DataFrame:
    """Re-impute each incomplete variable with a new forest, in ascending order of missing count."""
    order, pending_forests, n_recomputed = _order_by_missing_count(profiles), {}, 0
    n_rows = profiles[0].n + profiles[0].n_missing
    for idx in order:
        training_df = blocks.withColumn("targets", F.col("targets")[idx]).drop("keys")
        pending_forests[idx] = _train_forest(
            training_df, profiles, dict(pending_forests), idx, trainer
        )
        n_recomputed += sum(
            profiles[pending_idx].n_missing for pending_idx in pending_forests
        )
        if (
            n_recomputed >= n_rows
            or len(pending_forests) == _FORESTS_PER_CHECKPOINT
            or idx == order[-1]
        ):
            impute = partial(_impute_batches, profiles, pending_forests)
            blocks, pending_forests, n_recomputed = (
                checkpoint(blocks.mapInArrow(impute, blocks.schema)),
                {},
                0,
            )
    return blocks


def _train_forest(
    rows: DataFrame,
    profiles: list[_VariableProfile],
    latest: dict,
    place: int,
    trainer: forests.ForestTrainer,
) -> list[trees.Tree]:
    """Train a forest for the variable at index ``place`` after applying the ``latest`` forests."""
    scaled_mean = (profiles[place].start - profiles[place].low) / profiles[place].unit
    build_sample = partial(_sample, profiles, latest, place)
    return trainer.train(
        rows, build_sample, scaled_mean, partial(run_together, rows.sparkSession)
    )


def _sample(
    profiles: list[_VariableProfile], latest: dict, place: int, state: dict
) -> trees.TrainingSample:
    return _ImputationBlock(state, profiles, latest).sample(
        place, np.frombuffer(state["targets"])
    )


def _impute_batches(profiles: list[_VariableProfile], latest: dict, batches):
    for batch in batches:
        states = batch.select(["hashes", "bins", "gaps", "fills", "change"]).to_pylist()
        updates = [
            _ImputationBlock(state, profiles, latest).state() for state in states
        ]
        columns = {name: batch[name] for name in batch.column_names}
        yield pa.record_batch(
            columns | {name: [u[name] for u in updates] for name in updates[0]}
        )


class _ImputationBlock:
    """A block deserialised in a task, with imputations from the ``latest`` forests applied.

    Matrices have shape (variables, rows). ``change`` is the cumulative squared change in the
    block's imputed values, normalised by variance.
    """

    def __init__(
        self, state: dict, profiles: list[_VariableProfile], latest: dict | None = None
    ):
        self._hashes = np.frombuffer(state["hashes"], np.uint64)
        self._bins = (
            np.frombuffer(state["bins"], np.uint8).reshape(len(profiles), -1).copy()
        )
        missing_mask = np.unpackbits(
            np.frombuffer(state["gaps"], np.uint8), count=self._bins.size
        )
        self._gaps = missing_mask.view(bool).reshape(self._bins.shape)
        self._fills = np.frombuffer(state["fills"]).copy()
        self._change = state["change"]
        for idx, forest in (latest or {}).items():
            self._fill(idx, profiles[idx], forest)

    def state(self) -> dict:
        """Serialise the fields that imputation updates."""
        arrays = {"bins": self._bins.tobytes(), "fills": self._fills.tobytes()}
        return arrays | {"change": self._change}

    def sample(self, place: int, targets: np.ndarray) -> trees.TrainingSample:
        """Return the rows where variable ``place`` is observed, with all others as predictors."""
        observed = ~self._gaps[place]
        return trees.TrainingSample(
            self._hashes[observed], self._predictors(place, observed), targets
        )

    def fills_by_unit(self) -> np.ndarray:
        """Return the imputed values for each incomplete row, with observed cells set to 0."""
        imputed = np.zeros(self._gaps.shape)
        imputed[self._gaps] = self._fills
        return imputed.T[self._gaps.any(axis=0)]

    def _predictors(self, place: int, row_mask: np.ndarray) -> np.ndarray:
        return np.delete(self._bins.compress(row_mask, axis=1), place, axis=0)

    def _fill(
        self, place: int, profile: _VariableProfile, forest: list[trees.Tree]
    ) -> None:
        missing_mask = self._gaps[place]
        offset = np.count_nonzero(self._gaps[:place])
        predictions = forests.predict(forest, self._predictors(place, missing_mask))
        imputed = np.clip(
            profile.low + profile.unit * predictions, profile.low, profile.high
        )
        previous = self._fills[offset : offset + len(imputed)]
        self._change += float(np.square(imputed - previous).sum()) / (
            profile.variance or 1.0
        )
        previous[:], self._bins[place, missing_mask] = imputed, profile.binned(imputed)
