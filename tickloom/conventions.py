"""Research conventions shared by all jobs: frequencies, horizons and the train/test split."""

from __future__ import annotations

import datetime
from dataclasses import dataclass


@dataclass(frozen=True)
class Frequency:
    """A rebalancing frequency.

    ``embargo_start`` is the (month, day) in the last in-sample year from which labels with this
    horizon would overlap the out-of-sample period.
    """

    name: str
    horizon: int
    periods_per_year: int
    periods_per_month: float
    embargo_start: tuple[int, int]

    def training_cutoff(self, first_test_year: int) -> datetime.date:
        """Return the first date excluded from training."""
        return datetime.date(first_test_year - 1, *self.embargo_start)


FREQUENCIES = {
    "week": Frequency("week", 5, 52, 4.0, (12, 24)),
    "month": Frequency("month", 20, 12, 1.0, (12, 1)),
    "quarter": Frequency("quarter", 60, 4, 1 / 3, (10, 1)),
}


@dataclass(frozen=True)
class Horizon:
    """Training data configuration for a forecast horizon.

    Samples are taken at ``sample_freq``, optionally filtered to ``months``, and labelled by the return column ``ret``.
    """

    sample_freq: str
    ret: str
    embargo_freq: str
    months: tuple[int, ...] = ()


# Keyed by length in trading days. The two longest horizons downsample the monthly samples to minimize label overlap.
HORIZONS = {
    freq.horizon: Horizon(name, f"ret_{name}", name)
    for name, freq in FREQUENCIES.items()
} | {
    65: Horizon("month", "ret_quarter", "quarter", (3, 6, 9, 12)),
    260: Horizon("month", "ret_260d", "quarter", (12,)),
}

# Lookback window lengths for model inputs, in trading days.
LOOK_BACKS = (5, 20, 60)

# Forward return horizons in a panel, in trading days.
FORWARD_HORIZONS = (5, 20, 60, 65, 180, 250, 260)

# Equal and value weighting.
WEIGHTINGS = ("ew", "vw")

FIRST_TEST_YEAR = 2024


def get_frequency(name: str) -> Frequency:
    """Return the frequency with the given name, raising ``ValueError`` if it is unknown."""
    if name not in FREQUENCIES:
        raise ValueError(
            f"unknown frequency {name!r}; choose from {', '.join(FREQUENCIES)}"
        )
    return FREQUENCIES[name]


def get_frequency_for_horizon(horizon: int) -> Frequency:
    """Return the frequency with a nominal period of ``horizon`` trading days."""
    for freq in FREQUENCIES.values():
        if freq.horizon == horizon:
            return freq
    raise ValueError(f"no frequency has a horizon of {horizon} days")


def frequency_attribute_sql(attribute: str) -> str:
    """Build SQL that maps the ``freq`` column to a numeric frequency attribute, or null for unknown names."""
    cases = " ".join(
        f"WHEN '{name}' THEN {getattr(freq, attribute)!r}"
        for name, freq in FREQUENCIES.items()
    )
    return f"(CASE freq {cases} END)"


def out_of_sample(first_test_year: int = FIRST_TEST_YEAR) -> str:
    """Build the out-of-sample SQL filter, comparing ``date`` to a literal to allow predicate pushdown."""
    return f"(date >= DATE'{first_test_year:04d}-01-01')"
