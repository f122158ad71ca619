"""Labels, filters and splits that turn dated samples into training sets."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from tickloom.conventions import FIRST_TEST_YEAR, FORWARD_HORIZONS, FREQUENCIES
from tickloom.functions.frames import (
    PRECEDING_FRAME,
    aggregate,
    with_columns,
    explode_structs_sql,
    over,
    select_columns,
    struct_sql,
)
from tickloom.operators.ranking import CrossSections, quantile, top_rows
from tickloom.sources.store import materialize

# Return direction labels; UNKNOWN marks a return that is not yet available.
DOWN, UP, UNKNOWN = range(3)

# Horizon 0 is the same-day return.
LABELLED_RETURNS = {0: "ret"} | {days: f"ret_{days}d" for days in FORWARD_HORIZONS}


def with_return_labels(samples: DataFrame) -> DataFrame:
    """Add ``<return>_label`` and ``<return>_tstat`` for each horizon.

    By convention the t-statistic divides by the variance rather than the standard deviation, and is 0 when
    the variance is null or zero.
    """
    columns = {}
    for name in LABELLED_RETURNS.values():
        columns[f"{name}_label"] = (
            f"CASE WHEN {name} > 0 THEN {UP} WHEN {name} <= 0 THEN {DOWN} ELSE {UNKNOWN} END"
        )
        columns[f"{name}_tstat"] = f"IF(ewma_var != 0, {name} / ewma_var, 0D)"
    return with_columns(samples, **columns)


def labels_by_horizon(samples: DataFrame) -> DataFrame:
    """Unpivot the labels from :func:`with_return_labels` into one row per sample and horizon."""
    explode_expr = explode_structs_sql(
        struct_sql(
            horizon=str(days),
            horizon_ret=name,
            label=f"{name}_label",
            tstat=f"{name}_tstat",
        )
        for days, name in LABELLED_RETURNS.items()
    )
    return with_return_labels(samples).selectExpr("stock_id", "date", explode_expr)


def target_expressions(return_column: str) -> dict[str, str]:
    """Return SQL for each training target derived from a return column."""
    vol_adjusted_return = f"try_divide({return_column}, sqrt(ewma_var))"
    return {
        "label": f"int(({return_column} > 0) IS TRUE)",
        "raw_ret": return_column,
        "vol_adjust_ret": vol_adjusted_return,
    }


def with_targets(
    samples: DataFrame, return_column: str = "period_ret", drop_unlabelled: bool = False
) -> DataFrame:
    """Add the targets ``label``, ``raw_ret`` and ``vol_adjust_ret`` from a return column.

    By convention a null return has label 0; ``drop_unlabelled`` removes such samples instead.
    """
    if drop_unlabelled:
        samples = samples.where(f"{return_column} IS NOT NULL")
    return with_columns(samples, **target_expressions(return_column))


def filter_allowed_stocks(
    samples: DataFrame, allow_list: DataFrame | None
) -> DataFrame:
    """Keep samples whose ``stock_id`` is in ``allow_list``, or all samples if it is None."""
    return (
        samples
        if allow_list is None
        else samples.join(allow_list.select("stock_id"), "stock_id", "left_semi")
    )


def filter_usable_samples(
    samples: DataFrame, allow_list: DataFrame | None = None
) -> DataFrame:
    """Drop zero-variance samples (the price has never moved) and apply ``allow_list``. Null variances are kept."""
    return filter_allowed_stocks(
        samples.where("ewma_var IS DISTINCT FROM 0"), allow_list
    )


def before_embargo(first_test_year: int = FIRST_TEST_YEAR, freq: str = "freq") -> str:
    """Return a SQL predicate for samples whose label period, given their frequency, ends before the test years."""
    cutoffs = (
        f"WHEN '{name}' THEN DATE'{frequency.training_cutoff(first_test_year)}'"
        for name, frequency in FREQUENCIES.items()
    )
    return f"(date < CASE {freq} {' '.join(cutoffs)} END)"


def validate_samples(samples: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pass samples through, failing the job unless each key has exactly one image and one label."""
    counted = with_columns(samples, _copies=f"count(*) {over(keys)}")
    is_valid = "_copies = 1 AND image_md5 IS NOT NULL AND label IS NOT NULL"
    error_message = f"'sample ' || concat_ws('/', {', '.join(keys)}) || ' needs exactly one image and one label'"
    return counted.where(f"assert_true({is_valid}, {error_message}) IS NULL").drop(
        "_copies"
    )


def downsample_monthly_samples(samples: DataFrame) -> DataFrame:
    """Downsample month-end samples to quarter ends and year ends, with the matching ``target_ret``."""
    explode_expr = explode_structs_sql(
        [
            struct_sql(
                freq="'quarter'",
                _due="month(date) IN (3, 6, 9, 12)",
                target_ret="ret_quarter",
            ),
            struct_sql(freq="'year'", _due="month(date) = 12", target_ret="ret_260d"),
        ]
    )
    return samples.drop("freq").selectExpr("*", explode_expr).where("_due").drop("_due")


def with_move_scores(samples: DataFrame) -> DataFrame:
    """Add ``year`` and ``score`` (absolute period return / daily volatility), dropping unscorable samples."""
    valid_samples = samples.where("period_ret IS NOT NULL AND ewma_var > 0")
    return with_columns(
        valid_samples,
        year="year(date)",
        score="round(abs(period_ret) / sqrt(ewma_var), 10)",
    )


def keep_large_moves(scored: DataFrame, percentile: float) -> DataFrame:
    """Keep samples whose score is above their year's exact percentile; 0 keeps all samples."""
    if not 0 <= percentile <= 100:
        raise ValueError(f"a percentile lies between 0 and 100, not at {percentile}")
    if percentile == 0:
        return with_columns(scored, threshold="double(NULL)")
    by_year = CrossSections.measure(scored, ["year"])
    scores = by_year.subdivide(
        by_year.rows.select("year", "stock_id", "date", "score"), [], 1
    )
    thresholds = aggregate(
        scores.ranked("score"), ["year"], threshold=quantile("score", percentile / 100)
    )
    # Safe to broadcast: one threshold per calendar year.
    return by_year.rows.join(broadcast(thresholds), "year").where("score > threshold")


def annual_universe(
    samples: DataFrame,
    period_ends: DataFrame,
    size: int,
    allow_list: DataFrame | None = None,
) -> DataFrame:
    """Filter each year's samples to the top ``size`` stocks by market cap in June of that year.

    Candidate dates are June's first period end, then the rest in reverse order. ``selection_date`` is the
    first candidate covering more than half of the year's stocks, falling back to the one with the highest coverage.
    """
    samples = materialize(with_columns(samples, year="year(date)"))
    june_dates = select_columns(
        period_ends.where("month(date) = 6"),
        "date",
        attempt=f"IF(date = min(date) {over(['year(date)'])}, 0, 31 - day(date))",
    )
    coverage = aggregate(
        samples.where("month(date) = 6"), ["year", "date"], covered="count(*)"
    )
    stock_counts = aggregate(samples, ["year"], stocks="count(DISTINCT stock_id)")
    sort_key = struct_sql("IF(2 * covered > stocks, 0, stocks - covered)", "attempt")
    # Safe to broadcast: one date per calendar year.
    selection_dates = aggregate(
        coverage.join(june_dates, "date").join(stock_counts, "year"),
        ["year"],
        date=f"min_by(date, {sort_key})",
    )
    candidates = filter_allowed_stocks(
        samples.select("year", "date", "stock_id", "market_cap"), allow_list
    )
    order_by = "market_cap DESC NULLS LAST, stock_id"
    top_stocks = top_rows(
        candidates.join(broadcast(selection_dates), ["year", "date"]),
        ["year"],
        order_by,
        size,
        "size_rank",
    )
    constituents = select_columns(
        top_stocks, "year", "stock_id", "size_rank", selection_date="date"
    )
    return samples.join(constituents, ["year", "stock_id"])


def with_training_flags(
    samples: DataFrame,
    num_members: int,
    train_fraction: float = 0.7,
    seed: int = 0,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add ``trains``, one flag per ensemble member, true for exactly floor(train_fraction * n) of a group's n samples.

    Each member orders the samples by a hash of (seed, member, stock, date) and trains on the lowest hashes. The
    cutoff is found without a full sort: a histogram of the hashes' leading 16 bits locates its bin, and only
    that bin is ranked. ``samples`` is scanned three times, so it should be materialized.
    """
    hash_array = f"array({', '.join(f'xxhash64({seed}L, {member}, stock_id, date)' for member in range(num_members))})"
    hashed = samples.selectExpr(
        *keys, "stock_id", "date", f"posexplode({hash_array}) AS (member, draw)"
    )
    hashed = with_columns(hashed, bin="shiftright(draw, 48)")
    group_keys = [*keys, "member"]
    fraction = Fraction(str(train_fraction))
    train_count = f"sum(size) {over(group_keys)} * {fraction.numerator} div {fraction.denominator}"
    bins = with_columns(
        aggregate(hashed, [*group_keys, "bin"], size="count(*)"),
        wanted=f"{train_count} - coalesce(sum(size) {over(group_keys, 'bin', PRECEDING_FRAME)}, 0)",
    )
    # Both broadcast tables hold one entry per group and member, i.e. per network to be trained.
    cutoff_candidates = hashed.join(
        broadcast(bins.where("wanted >= 0 AND wanted < size")), [*group_keys, "bin"]
    )
    ranked_candidates = with_columns(
        cutoff_candidates,
        place=f"row_number() {over(group_keys, 'draw, stock_id, date')} - 1",
    )
    cutoffs = aggregate(
        ranked_candidates.where("place = wanted"),
        keys,
        _cutoffs="sort_array(collect_list((member, draw, stock_id, date)))",
    )
    if keys:
        samples_with_cutoffs = samples.join(broadcast(cutoffs), list(keys))
    else:
        samples_with_cutoffs = samples.withColumn("_cutoffs", cutoffs.scalar())
    train_flags = expr(
        f"transform({hash_array}, (draw, member) -> (member, draw, stock_id, date) < _cutoffs[member])"
    )
    return samples_with_cutoffs.withColumn("trains", train_flags).drop("_cutoffs")


def split_by_member(samples: DataFrame) -> DataFrame:
    """Explode ``trains`` into one row per sample and ensemble member, with ``split`` set to train or validate."""
    exploded = samples.selectExpr("*", "posexplode(trains) AS (member, _trains)")
    return with_columns(exploded, split="IF(_trains, 'train', 'validate')").drop(
        "trains", "_trains"
    )


def class_balance(samples: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the sample count and positive label rate per group. The job fails on a label other than 0 or 1."""
    validated_label = "IF(label IN (0, 1), label, raise_error('labels must be 0 or 1'))"
    return aggregate(
        samples, keys, samples="count(*)", up_share=f"avg({validated_label})"
    )
