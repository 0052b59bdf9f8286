"""Column expressions for p-values.

Spark SQL has no incomplete gamma or beta function, but every Spark distribution ships Apache Commons
Math and `try_reflect` calls it inside the JVM. Spark does not allow that call inside an aggregate, so
apply these after aggregation. The result is null if any argument is null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from staplestat.functions.f_distribution import LIMITING_DEGREES

ALPHA = 0.05

_SPECIAL_FUNCTIONS = "org.apache.commons.math3.special"


def _call_special_function(class_name: str, method: str, *args: Column) -> Column:
    double_args = [arg.cast("double") for arg in args]
    return F.try_reflect(
        F.lit(f"{_SPECIAL_FUNCTIONS}.{class_name}"), F.lit(method), *double_args
    ).cast("double")


def chi_squared_tail(statistic: Column, dof: Column) -> Column:
    """Return the upper-tail probability of the chi-squared distribution."""
    return _call_special_function("Gamma", "regularizedGammaQ", dof / 2, statistic / 2)


def f_tail(statistic: Column, numerator_dof: Column, denominator_dof: Column) -> Column:
    """Return the upper-tail probability of the F distribution."""
    d1 = numerator_dof
    d2 = F.when(denominator_dof > LIMITING_DEGREES, LIMITING_DEGREES).otherwise(
        denominator_dof
    )
    return _call_special_function(
        "Beta", "regularizedBeta", F.try_divide(d2, d2 + d1 * statistic), d2 / 2, d1 / 2
    )


def t_two_sided(statistic: Column, dof: Column) -> Column:
    """Return the two-sided p-value under Student's t distribution."""
    return f_tail(F.pow(statistic, 2), F.lit(1), dof)


def normal_two_sided(z: Column) -> Column:
    """Return the two-sided p-value under the standard normal distribution."""
    return chi_squared_tail(F.pow(z, 2), F.lit(1))


def coefficient_p_value(coefficient: Column, std_error: Column, dof: Column) -> Column:
    """Return the p-value of a two-sided t test against zero; 0 for a non-zero coefficient with zero standard error."""
    is_t_infinite = (std_error == 0) & (coefficient != 0)
    return F.when(is_t_infinite, 0.0).otherwise(
        t_two_sided(F.try_divide(coefficient, std_error), dof)
    )
