"""In-memory reference implementations of the statistics, using different algorithms from the library."""

import math
from collections import Counter
from functools import cache
from itertools import combinations
from types import SimpleNamespace

import numpy as np

from tests.helpers import read_table


def panel(data_dir):
    df = read_table(data_dir, "price_panel").to_pandas()
    wholesale = df.wholesale_price.where(df.wholesale_price != 0)
    df["margin_pct"] = (df.retail_price - wholesale) / wholesale
    df["year"] = [day.year for day in df.date]
    df["year_month"] = [day.isoformat()[:7] for day in df.date]
    df["has_outlier"] = False
    for price_col in ("retail_price", "wholesale_price"):
        q1, q3 = (
            df.groupby("commodity")[price_col].transform("quantile", q)
            for q in (0.25, 0.75)
        )
        df["has_outlier"] |= (df[price_col] < q1 - 3 * (q3 - q1)) | (
            df[price_col] > q3 + 3 * (q3 - q1)
        )
    return df


def margins(data_dir):
    return panel(data_dir).dropna(subset="margin_pct").reset_index(drop=True)


def price_changes(data_dir):
    df = panel(data_dir).dropna(subset="wholesale_price").sort_values("date")
    prev_price = df.groupby(["state", "commodity"]).wholesale_price.shift()
    return df.assign(
        change=df.wholesale_price / prev_price.where(prev_price != 0) - 1
    ).dropna(subset="change")


def samples_by_group(df, group_col, value_col="margin_pct"):
    return {
        key: group_df[value_col].to_numpy() for key, group_df in df.groupby(group_col)
    }


_NODES, _WEIGHTS = np.polynomial.legendre.leggauss(24)


def integrate_from(start, integrand):
    """Integrate from `start` to infinity using Gauss-Legendre quadrature on subintervals of increasing width."""
    edges = start + np.concatenate([[0], np.geomspace(1e-5, 400, 150)])
    half_widths = np.diff(edges)[:, None] / 2
    return float(
        (
            half_widths
            * _WEIGHTS
            * integrand(edges[:-1, None] + half_widths * (_NODES + 1))
        ).sum()
    )


def chi_squared_tail(statistic, dof):
    if statistic <= 1e-20:
        return 1.0
    a = dof / 2
    return integrate_from(
        math.log(statistic / 2), lambda t: np.exp(a * t - np.exp(t) - math.lgamma(a))
    )


def f_tail(statistic, d1, d2):
    if statistic <= 1e-20:
        return 1.0
    a, b = d1 / 2, d2 / 2
    log_beta = math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
    return integrate_from(
        math.log(statistic * a / b),
        lambda t: np.exp(a * t - (a + b) * np.logaddexp(0, t) - log_beta),
    )


@cache
def f_critical(d1, d2):
    low, high = 0.0, 1000.0
    for _ in range(55):
        mid = (low + high) / 2
        low, high = (mid, high) if f_tail(mid, d1, d2) > 0.05 else (low, mid)
    return low


def anova_power(n, k, f):
    """Compute ANOVA power as a Poisson mixture of central F tail probabilities, each integrated separately."""
    mean = n * f * f / 2
    critical_value = f_critical(k - 1, n - k)
    type_ii_error = 0.0
    for j in range(int(mean + 10 * math.sqrt(mean) + 30)):
        accept_prob = f_tail(
            (k - 1 + 2 * j) / (critical_value * (k - 1)), n - k, k - 1 + 2 * j
        )
        type_ii_error += (
            math.exp(j * math.log(mean) - mean - math.lgamma(j + 1)) * accept_prob
        )
        if accept_prob < 1e-14:
            break
    return 1 - type_ii_error


def benjamini_hochberg(tests):
    """Return a family of test results with BH-adjusted p-values and significance flags added."""
    p_values = np.sort(
        [test["p_value"] for test in tests if test["p_value"] is not None]
    )
    scaled = p_values * len(p_values) / np.arange(1, len(p_values) + 1)
    adjusted = [
        None if test["p_value"] is None else scaled[p_values >= test["p_value"]].min()
        for test in tests
    ]
    return [
        {**test, "p_value_bh": p, "significant_bh": p is not None and p <= 0.05}
        for test, p in zip(tests, adjusted)
    ]


def _tie_term(values):
    return sum(count**3 - count for count in Counter(values.tolist()).values())


def kruskal_wallis(df):
    n, k = len(df), df.state.nunique()
    result = {
        "n": n,
        "k_states": k,
        "h_statistic": None,
        "p_value": None,
        "epsilon_squared": None,
    }
    if k > 1 and df.margin_pct.nunique() > 1:
        ranks = df.margin_pct.rank().groupby(df.state)
        h = 12 / (n * (n + 1)) * (ranks.sum() ** 2 / ranks.count()).sum() - 3 * (n + 1)
        h /= 1 - _tie_term(df.margin_pct) / (n**3 - n)
        result.update(
            h_statistic=h,
            p_value=chi_squared_tail(h, k - 1),
            epsilon_squared=(h - k + 1) / (n - k) if n > k else None,
        )
    return result


def tests_by_commodity(df):
    return benjamini_hochberg(
        [
            {"commodity": name, **kruskal_wallis(group_df)}
            for name, group_df in df.groupby("commodity")
        ]
    )


def sort_by_effect_size(tests):
    return sorted(
        tests,
        key=lambda test: (
            test["epsilon_squared"] is None,
            -(test["epsilon_squared"] or 0),
            test["commodity"],
        ),
    )


@cache
def _rank_sum_counts(small, total):
    """Count the subsets of `small` ranks drawn from 1..`total`, indexed by rank sum."""
    counts = np.zeros((small + 1, small * total + 1))
    counts[0, 0] = 1
    for rank in range(1, total + 1):
        counts[1:, rank:] += counts[:-1, :-rank].copy()
    return counts[small]


def mann_whitney(a, b, allow_exact=True):
    """Return the Mann-Whitney U statistic for `a` and the two-sided p-value."""
    u = float((a[:, None] > b).sum() + (a[:, None] == b).sum() / 2)
    n = len(a) + len(b)
    n_pairs = len(a) * len(b)
    n_min = min(len(a), len(b))
    tie_term = _tie_term(np.concatenate([a, b]))
    if tie_term == n**3 - n:
        return u, 1.0
    if allow_exact and n_min <= 8 and not tie_term:
        counts = _rank_sum_counts(n_min, n)
        return u, min(
            1.0,
            2
            * counts[: int(min(u, n_pairs - u)) + n_min * (n_min + 1) // 2 + 1].sum()
            / counts.sum(),
        )
    z = (abs(u - n_pairs / 2) - 0.5) / math.sqrt(
        n_pairs / 12 * (n + 1 - tie_term / (n * (n - 1)))
    )
    return u, min(1.0, math.erfc(z / math.sqrt(2)))


def pairwise_tests(df):
    tests = []
    for commodity, group_df in df.groupby("commodity"):
        family = []
        for (state_a, a), (state_b, b) in combinations(
            samples_by_group(group_df, "state").items(), 2
        ):
            u, p = mann_whitney(a, b)
            keys = {"commodity": commodity, "state_a": state_a, "state_b": state_b}
            family.append(
                {
                    **keys,
                    "median_diff": np.median(a) - np.median(b),
                    "u_statistic": u,
                    "p_value": p,
                }
            )
        tests += benjamini_hochberg(family)
    return tests


def levene(groups):
    abs_deviations = [
        np.abs(values - np.median(values)) for values in groups if len(values)
    ]
    n = sum(map(len, abs_deviations))
    k = len(abs_deviations)
    if k < 2 or all(np.ptp(group) < 1e-15 for group in abs_deviations):
        return {"levene_stat": None, "levene_p": None}
    grand_mean = np.concatenate(abs_deviations).mean()
    ss_between = sum(
        len(group) * (group.mean() - grand_mean) ** 2 for group in abs_deviations
    )
    statistic = (
        ss_between
        / (k - 1)
        / (sum(len(group) * group.var() for group in abs_deviations) / (n - k))
    )
    return {"levene_stat": statistic, "levene_p": f_tail(statistic, k - 1, n - k)}


def _pseudo_inverse(design):
    """Compute the pseudo-inverse, using QR at full column rank because it is much faster than SVD."""
    q, r = np.linalg.qr(design)
    is_full_rank = len(r) == design.shape[1] and np.abs(r.diagonal()).min() > 1e-6
    return (
        np.linalg.solve(r, q.T) if is_full_rank else np.linalg.pinv(design, rcond=1e-10)
    )


def condition_number(fit):
    """Return the product of the largest singular values of the design matrix and its pseudo-inverse."""
    return (
        math.prod(
            np.linalg.eigvalsh(matrix @ matrix.T)[-1]
            for matrix in (fit.design.T, fit.inverse)
        )
        ** 0.5
    )


def fit_dense_ols(df, baseline_state=None):
    """Fit OLS using the pseudo-inverse of the full dummy-encoded design matrix."""
    terms = [("intercept", None)]
    for factor in ("state", "commodity", "year_month"):
        levels = sorted(set(df[factor]))
        reference_level = (
            baseline_state
            if factor == "state" and baseline_state is not None
            else levels[0]
        )
        terms += [(factor, level) for level in levels if level != reference_level]
    design = np.column_stack(
        [np.ones(len(df)), *[df[factor] == level for factor, level in terms[1:]]]
    )
    y = df.margin_pct.to_numpy()
    inverse = _pseudo_inverse(design)
    projection = inverse @ design
    rank = round(np.trace(projection))
    coefficients = inverse @ y
    residuals = y - design @ coefficients
    dof = len(y) - rank
    return SimpleNamespace(
        terms=terms,
        design=design,
        inverse=inverse,
        rank=rank,
        degrees=dof,
        residuals=residuals,
        coefficients=dict(zip(terms, coefficients)),
        determined={
            term: value
            for term, value, diag in zip(terms, coefficients, projection.diagonal())
            if diag > 1 - 1e-9
        },
        std_errors=dict(
            zip(
                terms,
                np.sqrt(
                    (inverse**2).sum(axis=1) * (residuals @ residuals) / max(dof, 1)
                ),
            )
        ),
        robust_errors=dict(zip(terms, np.sqrt(inverse**2 @ residuals**2))),
    )
