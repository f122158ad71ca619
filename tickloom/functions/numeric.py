"""Numeric SQL expressions that return null for undefined results instead of raising an error or returning NaN."""

from __future__ import annotations

# Compounded returns this close to zero are rounding error and must not determine a label's sign.
ZERO_TOLERANCE = 1e-10

# A standard deviation below this threshold is treated as zero.
MIN_DEVIATION = 1e-12

# Critical values for three, two and one significance stars.
TWO_SIDED_T = (2.575, 1.96, 1.645)
ONE_SIDED_T = (2.33, 1.645, 1.28)
P_LEVELS = (0.01, 0.05, 0.1)


def finite(value: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"IF(abs({value}) < double('infinity'), {value}, NULL)"


def snap_to_zero(value: str) -> str:
    """Replace values within ``ZERO_TOLERANCE`` of zero with exactly 0."""
    return f"IF(abs({value}) <= {ZERO_TOLERANCE}, 0D, {value})"


def round_half_even(value: str, decimals: int) -> str:
    """Round half to even in floating point; much cheaper than ``bround``, which converts via a decimal string."""
    return f"(rint(({value}) * 1e{decimals}) / 1e{decimals} + 0D)"


def sigmoid(value: str) -> str:
    return f"(1 / (1 + exp(-({value}))))"


def softplus(value: str) -> str:
    """Compute ``ln(1 + exp(value))`` without overflow."""
    return f"(greatest({value}, 0D) + log1p(exp(-abs({value}))))"


def fraction_where(condition: str) -> str:
    """Build an aggregate for the fraction of rows matching the condition, ignoring rows where it is null."""
    return f"avg(double({condition}))"


def correlation(x: str, y: str) -> str:
    """Build an aggregate for the Pearson correlation of complete pairs; null if either input is constant."""
    has_variance = f"min({x}) < max({x}) AND min({y}) < max({y})"
    return f"IF({has_variance}, try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y})), NULL)"


def stars_by_tstat(tstat: str, one_sided: bool = False) -> str:
    """Return zero to three significance stars for a t-statistic, or null for null input."""
    if one_sided:
        return _significance_stars(tstat, ">", ONE_SIDED_T)
    return _significance_stars(f"abs({tstat})", ">", TWO_SIDED_T)


def stars_by_pvalue(pvalue: str) -> str:
    """Return zero to three significance stars for a p-value, or null for null input."""
    return _significance_stars(pvalue, "<", P_LEVELS)


def format_with_stars(value: str, stars: str, decimals: int = 2) -> str:
    """Format the value for display and append its significance stars."""
    return f"IF({value} IS NULL, NULL, format_string('%.{decimals}f', bround({value}, {decimals})) || {stars})"


def _significance_stars(value: str, operator: str, levels: tuple[float, ...]) -> str:
    cases = [
        f"WHEN {value} {operator} {level}D THEN '{stars}'"
        for level, stars in zip(levels, ("***", "**", "*"))
    ]
    return f"(CASE {' '.join(cases)} WHEN {value} IS NOT NULL THEN '' END)"
