"""Mixing sources to target weights by repeating and thinning their documents. It uses only built-in functions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squarebook.llm.frames import broadcast_if_small, doc_id, with_prefix_sums
from squarebook.tuning import checkpoint_reliably

_HASH_RANGE = 1 << 53


def word_count(text: Column) -> Column:
    """The number of words between ASCII white space; 0 for a null text."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"\S+")).cast("long")


def source_sizes(docs: DataFrame, size: Column) -> DataFrame:
    """One row (source, source_size) per source. Null is a source like any other, and repeated rows all count."""
    return checkpoint_reliably(
        docs.groupBy("source").agg(
            F.coalesce(F.sum(size), F.lit(0)).alias("source_size")
        )
    )


def with_round_robin_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Give the sources, by code point with null last, the ``weights`` in turn."""
    numbered = with_prefix_sums(
        sources, [F.col("source").asc_nulls_last()], {"number": F.lit(1)}
    )
    weight = F.get(
        F.lit([float(weight) for weight in weights]),
        (F.col("number") % len(weights)).cast("int"),
    )
    return numbered.withColumn("weight", weight).drop("number")


def compute_repetition_rates(
    sources: DataFrame, max_repeats: int = 3, budget: float | None = None
) -> DataFrame:
    """For sources (source, source_size, weight), add each one's ``target`` size and its ``rate`` of repetition.

    The sources share ``budget``, by default their total size, by weight. No target exceeds ``max_repeats`` times its
    source; the excess goes to the others by weight. A source without words or a positive weight gets rate 0.
    """
    weight = F.col("weight")
    size = F.col("source_size")
    cap = size * float(max_repeats)
    sources = checkpoint_reliably(
        sources.select("source", size, F.greatest(weight, F.lit(0.0)).alias("weight"))
    )
    total_size, total_weight = sources.agg(F.sum(size), F.sum(weight)).first()

    # Sources fill up in this order. Taking any number of them as full underestimates what a unit of weight gets,
    # except for the right number, so the largest estimate is the answer and no iteration is needed.
    filling = with_prefix_sums(
        sources.filter(weight > 0),
        [cap / weight, F.col("source")],
        {"full_size": cap, "full_weight": weight},
    )
    left_over = F.lit(total_size if budget is None else budget) - F.col("full_size")
    per_weight = filling.agg(
        F.max(F.try_divide(left_over, F.lit(total_weight) - F.col("full_weight")))
    ).first()[0]

    target = F.least(cap, weight * (per_weight or 0.0))
    return sources.withColumns(
        {"target": target, "rate": F.coalesce(F.try_divide(target, size), F.lit(0.0))}
    )


def mix(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Every row of ``docs`` floor(rate) times, and once more with the fraction of its source's rate as probability.

    The draw is a hash of ``doc_id`` and ``seed``, so reruns agree, and rows with the same id, or none, share their
    luck. Sources that ``rates`` lacks are left out.
    """
    rated = with_source_columns(
        docs.select(doc_id(), "source", F.struct("*").alias("row")), rates, "rate"
    )
    rate = F.col("rate")
    luck = F.pmod(F.xxhash64("doc_id", F.lit(seed)), _HASH_RANGE) / _HASH_RANGE
    copies = F.floor(rate).cast("int") + (luck < rate - F.floor(rate)).cast("int")
    return rated.select("row", F.explode(F.array_repeat(F.lit(0), copies))).select(
        "row.*"
    )


def with_source_columns(
    docs: DataFrame, sources: DataFrame, *columns: str
) -> DataFrame:
    """Add its source's ``columns`` to each row. Rows are shuffled only if there are too many sources to broadcast."""
    known = broadcast_if_small(
        sources.select(F.col("source").alias("known_source"), *columns)
    )
    return docs.join(known, F.col("source").eqNullSafe(F.col("known_source"))).drop(
        "known_source"
    )
