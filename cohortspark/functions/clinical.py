"""Clinical formulas."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortspark.functions.values import as_column

# Constants of the race-free CKD-EPI 2021 creatinine equation (Inker et al., NEJM 2021).
# Per sex: the creatinine knot in mg/dL, the exponent below the knot, and a scale factor.
_FEMALE_COEFFICIENTS = (0.7, -0.241, 1.012)
_MALE_COEFFICIENTS = (0.9, -0.302, 1.0)
_EXPONENT_ABOVE_KNOT = -1.2
_RATE_AT_KNOT = 142.0
_AGE_DECAY_FACTOR = 0.9938


def egfr(creatinine: Column | str, age: Column | str, is_female: Column) -> Column:
    """Compute the estimated glomerular filtration rate, in mL/min/1.73 m².

    Returns null if creatinine or age is null. Uses the male coefficients if ``is_female`` is null.
    """
    creatinine = as_column(creatinine)

    def compute_base_rate(knot: float, exponent_below: float, factor: float) -> Column:
        exponent = F.when(creatinine < knot, exponent_below).otherwise(
            _EXPONENT_ABOVE_KNOT
        )
        return F.pow(creatinine / knot, exponent) * (_RATE_AT_KNOT * factor)

    base_rate = F.when(is_female, compute_base_rate(*_FEMALE_COEFFICIENTS)).otherwise(
        compute_base_rate(*_MALE_COEFFICIENTS)
    )
    return base_rate * F.pow(_AGE_DECAY_FACTOR, as_column(age))
