"""Mix sources to target weights by upsampling and downsampling whole documents."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbline.llm.words import word_count
from ebbline.operators.joins import join_lookup, join_null_safe, repeat_rows
from ebbline.operators.ranking import with_running_totals, with_position
from ebbline.storage.scratch import materialize


def uniform_draw(seed: int | Column) -> Column:
    """Return a deterministic uniform value in (0, 1), hashed from the seed and `doc_id`, or `text` if the ID is null."""
    doc_hash = F.xxhash64(
        F.lit(seed), "doc_id", F.when(F.isnull("doc_id"), F.col("text"))
    )
    return (F.shiftrightunsigned(doc_hash, 12) + 0.5) / float(1 << 52)


def compute_document_stats(docs: DataFrame) -> DataFrame:
    """Materialize a narrow projection that samples identically to `docs`, so planning reads the text only once.

    Columns: `doc_id`, `source`, the word count as `size`, a unique `row` number, and `text` only where the ID is null.
    """
    fallback_text = F.when(F.isnull("doc_id"), F.col("text")).alias("text")
    row_id = F.monotonically_increasing_id().alias("row")
    return materialize(
        docs.select(
            "doc_id", "source", word_count().alias("size"), fallback_text, row_id
        )
    )


def source_sizes(docs: DataFrame, size_col: Column | None = None) -> DataFrame:
    """Sum `size_col` (word count by default) as `source_size` for each `source`, including null."""
    total_size = F.coalesce(
        F.sum(word_count() if size_col is None else size_col), F.lit(0)
    )
    return materialize(docs.groupBy("source").agg(total_size.alias("source_size")))


def cycling_weights(sizes: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` from `weight_cycle`, round-robin in code point order with nulls last."""
    ranked = with_position(
        sizes.select("source"), [], [F.col("source").asc_nulls_last()]
    )
    weight_col = F.lit([float(weight) for weight in weight_cycle])[
        ((F.col("position") - 1) % len(weight_cycle)).cast("int")
    ]
    return ranked.select("source", weight_col.alias("weight"))


def repetition_rates(
    sizes: DataFrame,
    weights: DataFrame,
    budget_fraction: float = 1.0,
    max_rate: float = 3.0,
) -> DataFrame:
    """Return the `source_size`, `target` size and sampling `rate` for each `source`.

    Allocates `budget_fraction` of the total size by `weight`. Each target is capped at `max_rate` times its source's
    size, and the excess is redistributed by weight to the other sources, up to their own caps. Sources without a
    positive weight or size get a target of 0. Duplicate entries for a source in `weights` are summed.
    """
    weights = weights.where((F.col("weight") > 0) & ~F.isnan("weight")).groupBy(
        "source"
    )
    sources = join_null_safe(
        sizes,
        weights.agg(F.sum("weight").cast("double").alias("weight")),
        ["source"],
        "left",
    )
    sources = materialize(
        sources.fillna({"weight": 0.0}).withColumn(
            "cap", F.col("source_size") * float(max_rate)
        )
    )
    budget = budget_fraction * (sources.agg(F.sum("source_size")).first()[0] or 0)

    # Water-filling: sources reach their caps in order of cap / weight. If all earlier sources are capped, a source splits
    # the remaining budget with the later ones. Redistribution converges to the largest such allocation per unit weight.
    order_by = [F.col("cap") / F.col("weight"), "source"]
    ranked = with_running_totals(
        sources.where("weight > 0"), [], order_by, ["cap", "weight"]
    )
    remaining_budget = F.lit(float(budget)) - F.expr("running_cap - cap")
    (size_per_weight,) = ranked.agg(
        F.max(remaining_budget / F.expr("total_weight - running_weight + weight"))
    ).first()

    target = F.least("cap", F.col("weight") * (size_per_weight or 0.0))
    rate = F.coalesce(F.try_divide(target, "source_size"), F.lit(0.0))
    return sources.select(
        "source", "source_size", target.alias("target"), rate.alias("rate")
    )


def with_best_seeds(
    rates: DataFrame, doc_stats: DataFrame, seeds: Sequence[int] = range(32)
) -> DataFrame:
    """Add to the output of `repetition_rates` the `seed` that brings each source's sample closest to its target.

    A single seed can miss a small source's target by a wide margin. All seeds are evaluated in one pass over the output
    of `compute_document_stats`, with ties going to the first. This noticeably biases a document's sampling probability
    only if it makes up a large part of its source. Skip this step to keep draws stable as the corpus grows.
    """
    with_rates = join_lookup(doc_stats, rates, ["source"])
    base_size = F.floor("rate") * F.sum("size")
    extra_sizes = [
        F.sum(F.col("size") * _extra_copy(uniform_draw(seed))) for seed in seeds
    ]
    abs_errors = F.array(
        *[F.abs(base_size + extra_size - F.col("target")) for extra_size in extra_sizes]
    )
    source_errors = with_rates.groupBy(*rates.columns).agg(abs_errors.alias("misses"))
    best_position = F.array_position("misses", F.array_min("misses")).cast("int")
    return materialize(
        source_errors.select(
            *rates.columns,
            F.element_at(F.lit(list(seeds)), best_position).alias("seed")
        )
    )


def mix_sources(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Emit each document floor(rate) times, plus once more with probability equal to the rate's fractional part.

    Copies are identical in every column, including `doc_id`. Sampling is hash-based, so it is deterministic across
    reruns and task retries, and duplicate rows get the same number of copies. Sources without a rate are dropped.
    A `seed` column in `rates` overrides the `seed` argument.
    """
    seeded_rates = (
        rates if "seed" in rates.columns else rates.withColumn("seed", F.lit(seed))
    )
    nested_docs = docs.select(F.struct("*").alias("document"), "source")
    with_rates = join_lookup(
        nested_docs, seeded_rates.select("source", "rate", "seed"), ["source"]
    )
    num_copies = (F.floor("rate") + _extra_copy(uniform_draw(F.col("seed")))).alias(
        "copies"
    )
    with_copy_counts = with_rates.select(
        "*", "document.doc_id", "document.text"
    ).select("document", num_copies)
    return repeat_rows(with_copy_counts, "copies").select("document.*")


def _extra_copy(draw: Column) -> Column:
    return (draw < F.col("rate") - F.floor("rate")).cast("int")
