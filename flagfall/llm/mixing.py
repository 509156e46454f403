"""Source mixing: upsample or downsample documents to match target source weights."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flagfall.llm.corpus import (
    annotate_documents,
    document_key,
    join_lookup,
    temp_column_name,
)
from flagfall.llm.text import text_or_empty, word_count
from flagfall.session import materialize

_ALLOCATION_COLUMNS = ("source_size", "target", "rate")


def named_weights(weights: Mapping[str | None, float], default: float = 0.0) -> Column:
    """Look up each source's weight by name. A None key matches the null source."""
    cases = [
        F.when(F.col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    ]
    return F.coalesce(*cases, F.lit(float(default)))


def cyclic_weights(weights: Sequence[float]) -> Column:
    """Assign weights round-robin to sources in code point order, nulls last. Expects one row per source."""
    rank = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return F.lit([float(weight) for weight in weights])[rank % len(weights)]


def mix_sources(
    docs: DataFrame,
    weight: Column,
    budget: float = 1.0,
    max_rate: float = 3.0,
    size: Column | None = None,
    seed: int = 0,
    keep_unused: bool = False,
    trials: int = 64,
) -> DataFrame:
    """Emit each document floor(rate) times, plus once more with probability equal to the rate's fractional part.

    A total of ``budget`` times the corpus size is allocated to sources by ``weight``, an expression over
    ``source``; see `repetition_rates`. A document's ``size`` defaults to its word count, but can be another
    expression, such as a token count. Adds ``size``, ``source_size``, ``target``, ``rate`` and ``copy``
    (1-based). With ``keep_unused``, an unsampled document appears once with a null ``copy``.

    Sampling hashes the seed, id and text, so the result is the same across runs and for duplicate rows,
    each of which is counted. Null is treated as a regular source. A null size, or a null or empty text,
    counts as 0.

    A single sample can be far from the target when a few long documents dominate a source. Each source
    therefore tries ``trials`` seeds and uses the one closest to its target, or the first on a tie (rejective
    sampling). This only biases the inclusion probability of documents that make up a large part of their
    source. A single trial gives plain independent sampling. Texts are read twice and are never shuffled
    for the trials.
    """
    if budget < 0 or max_rate <= 0 or trials < 1:
        raise ValueError(
            "budget must not be negative, and max_rate and trials must be positive"
        )
    size = F.coalesce(
        word_count(text_or_empty()) if size is None else size.cast("long"), F.lit(0)
    )
    key = F.struct(F.col("source").alias("source"))
    hash_col = temp_column_name(docs, "lot")
    copies_col = temp_column_name(docs, "copies")
    sized_docs = docs.withColumns(
        {"size": size, hash_col: F.xxhash64(F.lit(seed), document_key())}
    )
    sampling_inputs = materialize(
        sized_docs.select("source", "size", F.col(hash_col).alias("lot"))
    )
    sources = (
        sampling_inputs.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", weight)
    )
    rates = repetition_rates(sources, budget, max_rate).select(
        key.alias("key"), *_ALLOCATION_COLUMNS
    )
    plans = _select_best_trials(
        join_lookup(sampling_inputs.withColumn("key", key), rates, "key"), trials
    )

    def build_columns(plan: Column) -> dict[str, Column]:
        return {name: plan[name] for name in _ALLOCATION_COLUMNS} | {
            copies_col: _sample_copy_count(plan["rate"], F.col(hash_col), plan["trial"])
        }

    annotated_docs = annotate_documents(
        sized_docs,
        plans.select(key.alias("key"), *_ALLOCATION_COLUMNS, "trial"),
        build_columns,
        key,
    )
    copy_numbers = F.when(F.col(copies_col) > 0, F.sequence(F.lit(1), copies_col))
    return annotated_docs.withColumn(
        "copy", (F.explode_outer if keep_unused else F.explode)(copy_numbers)
    ).drop(hash_col, copies_col)


def repetition_rates(sources: DataFrame, budget: float, max_rate: float) -> DataFrame:
    """Add each source's ``target`` size and sampling ``rate``, given its ``source_size`` and ``weight``.

    Each target is capped at ``max_rate`` times the source size, and the excess is redistributed by weight
    until no target exceeds its cap. A source with zero size or without a positive weight gets no allocation.
    If all other sources are capped, the mix stays below its budget.
    """
    weight = F.col("weight")
    sources = materialize(
        sources.withColumn("weight", F.greatest(weight.cast("double"), F.lit(0.0)))
    )
    cap = F.col("source_size") * float(max_rate)
    scale, n_capped = 0.0, None
    while True:
        is_capped = cap <= weight * scale
        totals = sources.agg(
            F.count_if(is_capped).alias("n_full"),
            (
                F.sum("source_size") * budget
                - F.sum(F.when(is_capped, cap).otherwise(0))
            ).alias("to_share"),
            F.sum(F.when(~is_capped, weight)).alias("open_weight"),
        ).first()
        if totals.n_full == n_capped or not totals.open_weight:
            break
        scale = max(scale, totals.to_share / totals.open_weight)
        n_capped = totals.n_full
    rate = (
        F.when(cap == 0, 0.0)
        .when(is_capped, float(max_rate))
        .otherwise(weight * scale / F.col("source_size"))
    )
    return sources.withColumns({"target": F.least(cap, weight * scale), "rate": rate})


def _sample_copy_count(rate: Column, doc_hash: Column, trial: Column) -> Column:
    """Return floor(rate), plus one if the document's uniform draw for this trial is below the fractional part."""
    uniform = F.shiftrightunsigned(F.xxhash64(doc_hash, trial), 11) / 2.0**53
    return F.floor(rate) + (uniform < rate - F.floor(rate)).cast("long")


def _select_best_trials(sampling_inputs: DataFrame, trials: int) -> DataFrame:
    """Select the ``trial`` closest to each source's target. Each task shuffles one partial sum per source and trial."""
    trial_rows = sampling_inputs.withColumn(
        "trial", F.explode(F.sequence(F.lit(1), F.lit(trials)))
    )
    sampled_size = F.sum(
        F.col("size") * _sample_copy_count(F.col("rate"), F.col("lot"), F.col("trial"))
    )
    deviations = trial_rows.groupBy("source", *_ALLOCATION_COLUMNS, "trial").agg(
        F.abs(sampled_size - F.col("target")).alias("miss")
    )
    return deviations.groupBy("source", *_ALLOCATION_COLUMNS).agg(
        F.min(F.struct("miss", "trial"))["trial"].alias("trial")
    )
