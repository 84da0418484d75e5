"""Study configuration.

The default study tests whether a beta-blocker given in the first day of intensive care lowers the
risk of later acute kidney injury (AKI) in adults with sepsis.
"""

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass, is_dataclass
from typing import Any, Self, get_args, get_origin, get_type_hints

from cohortspark.operators.imputation import ForestSettings

ORDERS = "prescriptions"
INFUSIONS = "inputevents"
DOSE_SOURCES = (ORDERS, INFUSIONS)

OUTCOME = "aki"


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise ValueError(message)


@dataclass(frozen=True)
class DrugClass:
    """A 0/1 ``column`` flagging doses in ``sources`` whose drug name contains any of ``terms``."""

    column: str
    terms: tuple[str, ...]
    sources: tuple[str, ...] = DOSE_SOURCES

    def __post_init__(self):
        _require(self.column.isidentifier(), f"{self.column!r} cannot name a column.")
        _require(
            bool(self.terms) and all(self.terms),
            f"{self.column} needs non-empty terms.",
        )
        _require(
            bool(self.sources) and set(self.sources) <= set(DOSE_SOURCES),
            f"The sources of {self.column} must be among {DOSE_SOURCES}.",
        )

    @property
    def label(self) -> str:
        """The name used in reports: the first term, capitalised."""
        return self.terms[0].capitalize()


# Treatment drugs, and the co-treatments that may confound their effect.
BETA_BLOCKERS = (
    DrugClass("bb_labetalol", ("labetalol",)),
    DrugClass("bb_metoprolol", ("metoprolol",)),
    DrugClass("bb_esmolol", ("esmolol",)),
)
COTREATMENTS = (
    DrugClass(
        "vasopressor",
        ("norepinephrine", "epinephrine", "dopamine", "phenylephrine", "vasopressin"),
        (INFUSIONS,),
    ),
    DrugClass(
        "loop_diuretics",
        ("furosemide", "bumetanide", "torsemide", "ethacrynic"),
        (ORDERS,),
    ),
    DrugClass(
        "nephrotoxic_antibiotics",
        ("vancomycin", "gentamicin", "tobramycin", "amikacin"),
        (ORDERS,),
    ),
    DrugClass("insulin", ("insulin",), (ORDERS,)),
    DrugClass("platelet_infusion", ("platelet",), (INFUSIONS,)),
)

# The ICD-9 and ICD-10 categories of hypertensive disease.
HYPERTENSION_PREFIXES = (
    "401",
    "402",
    "403",
    "404",
    "405",
    "I10",
    "I11",
    "I12",
    "I13",
    "I14",
    "I15",
)

# The candidate confounders. Their order breaks ties in every report and model.
CONTINUOUS_COVARIATES = (
    "age",
    "weight",
    "heart_rate",
    "systolic",
    "diastolic",
    "respiratory_rate",
    "temperature",
    "spo2",
    "sofa",
    "sapsii",
    "cci",
    "creatinine",
    "bun",
    "platelet",
    "wbc",
    "rdw",
    "hemoglobin",
    "hematocrit",
    "glucose",
    "calcium",
    "bicarbonate",
    "sodium",
    "potassium",
    "chloride",
    "inr",
    "pt",
    "ptt",
    "urine_output_24h",
    "egfr",
)
BINARY_COVARIATES = (
    "gender_male",
    "heart_failure",
    "ami",
    "ckd",
    "hypertension",
    "diabetes",
    "ventilation",
    "vasopressor",
    "loop_diuretics",
    "nephrotoxic_antibiotics",
    "cabg",
    "insulin",
    "platelet_infusion",
)


@dataclass(frozen=True)
class CohortSpec:
    """All settings that determine the contents of the stage tables.

    Baseline runs from ICU admission to the landmark, and follow-up from the landmark to discharge.
    Column names such as ``excl_icu_lt_24h`` stay the same when a threshold changes.
    """

    landmark_hours: int = 24
    min_age: float = 18.0
    min_egfr: float = 15.0
    min_aki_stage: int = 1
    treatment: str = "beta_blocker"
    treatment_drugs: tuple[DrugClass, ...] = BETA_BLOCKERS
    cotreatments: tuple[DrugClass, ...] = COTREATMENTS
    creatinine_label: str = "creatinine"
    rdw_label: str = "rdw"
    ventilation_status: str = "InvasiveVent"
    hypertension_prefixes: tuple[str, ...] = HYPERTENSION_PREFIXES
    bypass_terms: tuple[str, ...] = ("coronary artery bypass",)

    def __post_init__(self):
        _require(self.landmark_hours > 0, "landmark_hours must be positive.")
        _require(bool(self.treatment_drugs), "The treatment needs at least one drug.")
        _require(
            self.treatment.isidentifier(), f"{self.treatment!r} cannot name a column."
        )
        columns = [
            self.treatment,
            *(d.column for d in self.treatment_drugs + self.cotreatments),
        ]
        _require(
            len(set(columns)) == len(columns), f"Column names repeat in {columns}."
        )


@dataclass(frozen=True)
class AnalysisSpec:
    """All settings for the statistical analysis of the stage tables.

    ``key`` and ``outcome`` name the unique ID and 0/1 outcome columns of the analysis table. Each
    ``categorical`` column is one-hot encoded as binary covariates, dropping its most frequent level.

    Stays are matched exactly on the ``match_within`` columns. Each of their levels, of which there
    may be tens of thousands, has its own intercept in the propensity model.
    """

    key: str = "stay_id"
    outcome: str = OUTCOME
    continuous: tuple[str, ...] = CONTINUOUS_COVARIATES
    binary: tuple[str, ...] = BINARY_COVARIATES
    categorical: tuple[str, ...] = ()
    max_missing_share: float = 0.20
    forest: ForestSettings = ForestSettings()
    caliper: float = 0.018
    max_imbalance: float = 0.1
    p_enter: float = 0.10
    p_remove: float = 0.10
    subgroup_age: float = 65.0
    combination_label: str = "More than two types"
    match_within: tuple[str, ...] = ()

    def __post_init__(self):
        columns = self.covariates + self.categorical
        _require(bool(columns), "The analysis needs at least one covariate.")
        for name in self.match_within:
            _require(
                name.isidentifier(), f"{name!r} cannot name a column to match within."
            )
        columns += self.match_within
        duplicates = sorted({name for name in columns if columns.count(name) > 1})
        _require(
            not duplicates, f"A covariate is listed twice: {', '.join(duplicates)}."
        )
        _require(self.caliper >= 0, "caliper cannot be negative.")
        for name in ("max_missing_share", "p_enter", "p_remove"):
            _require(
                0 < getattr(self, name) <= 1, f"{name} must be above 0 and at most 1."
            )

    @property
    def covariates(self) -> tuple[str, ...]:
        """All numeric candidate confounders, in study order."""
        return self.continuous + self.binary


@dataclass(frozen=True)
class StudySpec:
    """Full study configuration. Changing only ``analysis`` leaves stored stage tables valid."""

    cohort: CohortSpec = CohortSpec()
    analysis: AnalysisSpec = AnalysisSpec()

    @classmethod
    def from_json(cls, text: str) -> Self:
        """Parse a spec from JSON. Omitted settings keep their defaults; unknown ones are errors."""
        return _convert(json.loads(text), cls, "study")

    def to_json(self) -> str:
        """Serialise all settings to JSON that ``from_json`` can parse."""
        return json.dumps(asdict(self), indent=2)


DEFAULT = StudySpec()


def _convert(value: Any, type_hint: Any, path: str) -> Any:
    if is_dataclass(type_hint):
        _require(isinstance(value, Mapping), f"{path} must be an object.")
        hints = get_type_hints(type_hint)
        unknown = sorted(set(value) - set(hints))
        _require(not unknown, f"Unknown settings in {path}: {', '.join(unknown)}.")
        return type_hint(
            **{key: _convert(value[key], hints[key], f"{path}.{key}") for key in value}
        )
    if get_origin(type_hint) is tuple:
        _require(isinstance(value, list), f"{path} must be a list.")
        return tuple(_convert(item, get_args(type_hint)[0], path) for item in value)
    if type(None) in get_args(type_hint):
        return None if value is None else _convert(value, get_args(type_hint)[0], path)
    allowed_types = (int, float) if type_hint is float else (type_hint,)
    _require(
        type(value) in allowed_types, f"{path} must be of type {type_hint.__name__}."
    )
    return type_hint(value)
