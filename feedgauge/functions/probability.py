"""Tail probabilities of test statistics, computed with the Commons Math library that ships with Spark."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPECIAL_FUNCTIONS_PACKAGE = "org.apache.commons.math3.special"


def _call_special_function(class_name: str, method_name: str, *args: Column) -> Column:
    double_args = [arg.cast("double") for arg in args]
    return F.try_reflect(
        F.lit(f"{_SPECIAL_FUNCTIONS_PACKAGE}.{class_name}"),
        F.lit(method_name),
        *double_args,
    ).cast("double")


def student_t_two_sided_p_value(t: Column, dof: Column) -> Column:
    """Return P(|T| >= |t|) for Student's T with `dof` degrees of freedom."""
    t_squared, half = t * t, F.lit(0.5)
    # Near t = 0, dof / (dof + t^2) is so close to 1 that it loses precision, so use the complement.
    central_prob = _call_special_function(
        "Beta",
        "regularizedBeta",
        F.try_divide(t_squared, dof + t_squared),
        half,
        dof / 2,
    )
    tail_prob = _call_special_function(
        "Beta", "regularizedBeta", F.try_divide(dof, dof + t_squared), dof / 2, half
    )
    return F.when(t_squared < 1, 1 - central_prob).when(t_squared >= 1, tail_prob)


def normal_upper_tail(z: Column) -> Column:
    """Return P(Z >= z) for a standard normal Z."""
    return _call_special_function("Erf", "erfc", z / 2**0.5) / 2


def chi_square_upper_tail(statistic: Column, dof: int) -> Column:
    """Return P(X >= statistic) for a chi-square X with `dof` degrees of freedom."""
    return _call_special_function(
        "Gamma", "regularizedGammaQ", F.lit(dof / 2), statistic / 2
    )
