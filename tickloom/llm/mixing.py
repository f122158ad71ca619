"""Weighted source mixing with exact word budgets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count_if,
    least,
    lit,
    md5,
    struct,
    substring,
    when,
)

from tickloom.functions.frames import aggregate, with_columns, select_columns
from tickloom.llm.documents import (
    WHITESPACE_PATTERN,
    NON_WHITESPACE_PATTERN,
    doc_id,
    scan_width,
    text_or_empty,
    word_count,
)
from tickloom.llm.prefix_sums import exclusive_prefix_sum, with_prefix_sums
from tickloom.llm.skew import join_lookup_table
from tickloom.sources.store import materialize

_MAX_SORT_KEY = (1 << 62) - 1


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    total_words: int | None = None,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return one row per document with the number of words sampled from it (``taken``) across all epochs.

    ``total_words`` defaults to the corpus size and is allocated to each ``source`` by its ``weight`` in ``weights``.
    Each ``target`` is capped at ``max_epochs`` times ``source_size``, and the excess goes to the other sources.
    A source contributes as many full epochs as fit. For the final partial epoch, its documents are ordered by id
    hash and sampled until their cumulative size reaches the rounded target, truncating the last one if needed.

    Null is treated as a separate source. Sources without a positive weight contribute nothing, nor do null or blank
    texts, whose ``size`` is 0. Rows with the same id are sampled consecutively, shortest first, and rows with a null
    id are hashed by text. The result depends only on the rows and the seed.
    """
    doc_sizes = materialize(
        docs.select(
            doc_id(),
            _source_key(),
            _sampling_hash(seed),
            word_count(text_or_empty()).alias("size"),
        )
    )
    budgets = _compute_source_budgets(doc_sizes, weights, total_words, max_epochs)
    with_offsets = with_prefix_sums(
        doc_sizes, ["draw", "size"], ["source_key"], words_before="size"
    )
    return select_columns(
        with_columns(
            join_lookup_table(with_offsets, budgets, "source_key", "draw"),
            words_left="last_epoch_words - words_before",
        ),
        "doc_id",
        "source_key.source",
        "size",
        "source_size",
        "target",
        "whole_epochs * size + least(size, greatest(words_left, 0)) AS taken",
        "whole_epochs",
        "draw",
        "words_left",
    )


def mix(
    docs: DataFrame,
    weights: DataFrame,
    total_words: int | None = None,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Apply :func:`plan_mix`, returning each row of ``docs`` once per time it is sampled, in random order.

    All columns are unchanged, except that the ``text`` of a source's last document may be truncated. Text is
    shuffled only once, since each row's epoch count follows from its source's cutoff. Partitions are contiguous
    ranges of a global order that does not depend on the partition count.
    """
    plan = plan_mix(docs, weights, total_words, max_epochs, seed).withColumn(
        "source_key", _source_key()
    )
    cutoff_expr = "max(struct(draw, words_left)) FILTER (WHERE words_left > 0)"
    cutoffs = materialize(
        aggregate(plan, ["source_key", "whole_epochs"], cut=cutoff_expr)
    )

    keyed_docs = docs.where(text_or_empty().rlike(NON_WHITESPACE_PATTERN)).select(
        _source_key(), _sampling_hash(seed), struct("*").alias("row")
    )
    with_epochs = with_columns(
        join_lookup_table(keyed_docs, cutoffs, "source_key", "draw"),
        epochs="whole_epochs + IF(draw <= cut.draw, 1, 0)",
    )
    replicated = select_columns(
        with_columns(
            with_epochs.where("epochs > 0"), epoch="explode(sequence(1, epochs))"
        ),
        "row",
        place=f"xxhash64(source_key, draw, epoch) & {_MAX_SORT_KEY}",
        words_left="IF(epoch > whole_epochs AND draw = cut.draw, cut.words_left, NULL)",
    )
    size_at_cutoff = when(col("words_left").isNotNull(), word_count(col("row.text")))
    # Sort keys are uniformly distributed, so use equal-width ranges. Sampling for bounds would rescan the text.
    num_partitions = scan_width(docs)
    partitioned = with_columns(
        replicated, range_no=f"int(place div {_MAX_SORT_KEY // num_partitions + 1})"
    ).repartitionById(num_partitions, "range_no")
    words_before = exclusive_prefix_sum(
        "size", ["place", "range_no"], "size, xxhash64(row.text)"
    )
    with_word_limits = with_columns(
        partitioned.withColumn("size", size_at_cutoff),
        words_left=f"words_left - {words_before}",
    )
    prefix_pattern = concat(
        lit(f"^(?:{WHITESPACE_PATTERN}*+{NON_WHITESPACE_PATTERN}++){{"),
        col("words_left").cast("string"),
        lit("}+"),
    )
    truncated_text = call_function(
        "regexp_extract", col("row.text"), prefix_pattern, lit(0)
    )
    text = when(col("words_left") < col("size"), truncated_text).otherwise(
        col("row.text")
    )
    sampled = with_word_limits.where("words_left IS NULL OR words_left > 0")
    return sampled.select(col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _source_key() -> Column:
    """Wrap ``source`` in a struct to make a null-safe join key."""
    return struct(col("source").cast("string").alias("source")).alias("source_key")


def _sampling_hash(seed: int) -> Column:
    """Return a deterministic 60-bit hash of the seed and the document id, or its text if the id is null."""
    doc_key = coalesce(col("doc_id").cast("string"), md5(text_or_empty()))
    digest = md5(concat_ws(":", lit(str(seed)), doc_key))
    return conv(substring(digest, 1, 15), 16, 10).cast("bigint").alias("draw")


def _compute_source_budgets(
    doc_sizes: DataFrame, weights: DataFrame, total_words: int | None, max_epochs: int
) -> DataFrame:
    """Compute each source's target as full epochs plus remaining words. Materialized so the table's size is known."""
    source_weights = (
        weights.where("weight > 0")
        .groupBy(_source_key())
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    totals = aggregate(doc_sizes, ["source_key"], source_size="sum(size)").join(
        source_weights, "source_key", "left"
    )
    sources = materialize(
        with_columns(
            totals, weight="coalesce(weight, 0)", cap=f"source_size * {max_epochs}"
        )
    )
    if total_words is None:
        total_words = sources.agg(F.sum("source_size")).first()[0] or 0

    # Each iteration caps the sources that exceed their limit, which can only increase the other allocations.
    allocation, prev_num_capped = lit(0.0), -1
    while True:
        exceeds_cap = allocation > col("cap")
        num_capped, capped_words, uncapped_weight = sources.agg(
            count_if(exceeds_cap),
            F.sum(when(exceeds_cap, col("cap"))),
            F.sum(when(~exceeds_cap, col("weight"))),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            break
        allocation = (
            col("weight") * (total_words - (capped_words or 0)) / uncapped_weight
        )
        prev_num_capped = num_capped

    targets = with_columns(
        sources.withColumn("target", least(allocation, "cap")),
        budget="bigint(round(target))",
    )
    return materialize(
        select_columns(
            targets,
            "source_key",
            "source_size",
            "target",
            whole_epochs="budget div greatest(source_size, 1)",
            last_epoch_words="budget % greatest(source_size, 1)",
        )
    )
