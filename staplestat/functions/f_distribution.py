"""Critical values and power of the F test.

These require root finding, which a column expression cannot do. They run once per test, never per price row.
All calculations use the beta distribution: F(d1, d2) exceeds f exactly when Beta(d1/2, d2/2) exceeds
d1*f / (d1*f + d2).
"""

import math
from collections.abc import Callable
from itertools import count

import numpy as np

# Cap on the denominator degrees of freedom. Above it, rounding error outweighs any change in the distribution.
LIMITING_DEGREES = 1e9


def _log_beta(a: float, b: float) -> float:
    small, large = sorted((a, b))
    if large < 1e4:
        return math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
    # Use Stirling's series to avoid catastrophic cancellation between the two large log-gamma terms.
    total = a + b
    log_gamma_ratio = (large - 0.5) * math.log1p(small / large) + small * (
        math.log(total) - 1
    )
    return math.lgamma(small) - log_gamma_ratio + small / (12 * large * total)


def _log_first_term(x: float, a: float, b: float) -> float:
    """Return log(I_x(a, b) - I_x(a + 1, b))."""
    return a * math.log(x) + b * math.log1p(-x) - math.log(a) - _log_beta(a, b)


def beta_cdf(x: float, a: float, b: float) -> float:
    """Evaluate the regularized incomplete beta function I_x(a, b) using its continued fraction (DLMF 8.17.22)."""
    if not 0 < x < 1:
        return float(x >= 1)
    use_symmetry = x > (a + 1) / (a + b + 2)
    log_scale = _log_first_term(x, a, b)
    if use_symmetry:
        log_scale += math.log(a / b)
        x, a, b = 1 - x, b, a
    fraction, lentz_c, lentz_d = 1.0, 1.0, 0.0
    for step in count(1):
        m = step // 2
        numerator = -(a + m) * (a + b + m) if step % 2 else m * (b - m)
        term = numerator * x / ((a + step - 1) * (a + step))
        lentz_c = 1 + term / lentz_c
        lentz_d = 1 / (1 + term * lentz_d)
        fraction *= lentz_c * lentz_d
        if step % 2 and abs(lentz_c * lentz_d - 1) < 1e-14:
            break
    probability = math.exp(log_scale) / fraction
    return 1 - probability if use_symmetry else probability


def _find_positive_root(
    increasing_func: Callable[[float], float], target: float
) -> float:
    low, high = 0.0, 1.0
    while increasing_func(high) < target:
        low, high = high, 2 * high
    while high - low > 1e-13 * max(high, 1e-9):
        mid = (low + high) / 2
        low, high = (mid, high) if increasing_func(mid) < target else (low, mid)
    return (low + high) / 2


def f_critical(d1: float, d2: float, alpha: float) -> float:
    """Return the critical value that a central F(d1, d2) exceeds with probability `alpha`."""
    d2 = min(d2, LIMITING_DEGREES)
    return _find_positive_root(
        lambda f: beta_cdf(d1 * f / (d1 * f + d2), d1 / 2, d2 / 2), 1 - alpha
    )


def t_critical(dof: float, alpha: float) -> float:
    """Return the two-sided critical value of Student's t distribution."""
    return math.sqrt(f_critical(1, dof, alpha))


def power_curve(d1: float, d2: float, alpha: float) -> Callable[[float], float]:
    """Return the power of the level-`alpha` F test as a function of the noncentrality parameter.

    A noncentral beta is a Poisson mixture of Beta(a + j, b). The rejection probability is `alpha` for
    j = 0 and grows by one series term per step, so no further incomplete beta evaluations are needed.
    """
    d2 = min(d2, LIMITING_DEGREES)
    a, b = d1 / 2, d2 / 2
    scaled_critical = d1 * f_critical(d1, d2, alpha)
    x = scaled_critical / (scaled_critical + d2)

    def compute_power(noncentrality: float) -> float:
        mean = noncentrality / 2
        if mean == 0:
            return alpha
        truncation_radius = 10 * math.sqrt(mean) + 40
        if (
            mean > truncation_radius
            and beta_cdf(x, a + mean - truncation_radius, b) < 1e-17
        ):
            return 1.0
        j = np.arange(math.ceil(mean + truncation_radius))
        log_weights = np.cumsum(np.log(mean / np.maximum(j, 1)))
        weights = np.exp(log_weights - log_weights.max())
        log_ratios = np.log(x * (a + b + j) / (a + j + 1))
        terms = np.exp(_log_first_term(x, a, b) + np.cumsum(log_ratios) - log_ratios)
        rejection_probs = alpha + np.cumsum(terms) - terms
        return min(1.0, float(weights @ rejection_probs / weights.sum()))

    return compute_power


def required_noncentrality(d1: float, d2: float, alpha: float, power: float) -> float:
    """Return the noncentrality parameter at which the level-`alpha` F test reaches `power`."""
    return _find_positive_root(power_curve(d1, d2, alpha), power)
