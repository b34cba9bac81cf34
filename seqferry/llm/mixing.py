"""Mixing sources to target weights: how often each document is repeated in the training mix."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seqferry.llm.columns import free_name, word_count

# Ways in which the extra copies of a source are drawn before the best one is taken.
TRIALS = 64


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Words that each source gives to the mix: columns source, source_size and target.

    `sizes` has one row per document (source, size).  All targets add up to
    `share` times the corpus.  A target never exceeds `most` times its source;
    what is over goes to the others by weight.  The result is therefore
    min(most * source_size, level * weight) with one common level: sources
    reach their limit in the order of limit / weight, so running sums over
    that order give the level after each, and the first level that the next
    source can take is the one that holds.  Both windows see one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = (F.row_number().over(by_name) - 1) % len(weights)
    weighted = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (place + 1).cast("int")))
    limited = weighted.withColumn("limit", F.lit(float(most)) * F.col("source_size"))
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before, every = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rest = F.lit(float(share)) * F.sum("source_size").over(every) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    rest_weight = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    levels = limited.withColumn("level", rest / rest_weight)
    holds = F.min(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.struct(F.col("limit") / F.col("weight"), "level")))
    target = F.least(F.col("limit"), F.coalesce(holds.over(every)["level"] * F.col("weight"), F.col("limit")))
    return levels.select("source", "source_size", target.alias("target"))


def _extra_copy(rate: Column, trial: Column | int, seed: int) -> Column:
    """1 for documents that get one copy more than the whole part of the rate, with the probability of its fraction."""
    trial = trial if isinstance(trial, Column) else F.lit(trial)
    coin = F.shiftrightunsigned(F.xxhash64(F.lit(seed), trial, F.col("doc_id").cast("long")), 11) / F.lit(float(2**53))
    return (coin < rate - F.floor(rate)).cast("long")


def source_rates(sizes: DataFrame, weights: Sequence[float], share: float, most: float, seed: int) -> DataFrame:
    """Columns source, source_size, target, rate and trial, one row per source.

    A source's extra copies are drawn in `TRIALS` ways at once; `trial` is the draw whose words come nearest to the
    target, so that sources of a few documents meet theirs too.
    """
    targets = source_targets(sizes, weights, share, most).withColumnRenamed("source", "of_source")
    rates = targets.withColumn("rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))
    drawn = sizes.join(rates, F.col("source").eqNullSafe(F.col("of_source")))
    words = [F.sum(F.col("size") * (F.floor("rate") + _extra_copy(F.col("rate"), i, seed))).alias(f"words_{i}") for i in range(TRIALS)]
    totals = drawn.groupBy("source", "source_size", "target", "rate").agg(*words)
    nearest = F.least(*[F.struct(F.abs(F.col(f"words_{i}") - F.col("target")).alias("miss"), F.lit(i).alias("trial")) for i in range(TRIALS)])
    return totals.select("source", "source_size", "target", "rate", nearest["trial"].alias("trial"))


def plan_mix(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0, seed: int = 17) -> DataFrame:
    """Copies of each document in the mix, as doc_id, source, size, source_size, target, copies.

    A source's repetition rate is target / size.  Each document gets floor(rate)
    copies and one more with the probability of the fraction, decided by a
    hash of its id and the seed, so that reruns agree.  Weights go to the
    sources in code point order, null last, and repeat.  Null texts count 0
    words; an empty table gives no rows; repeated rows are decided alike.
    """
    sizes = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    rates = source_rates(sizes, weights, share, most, seed).withColumnRenamed("source", "of_source")
    copies = F.floor("rate") + _extra_copy(F.col("rate"), F.col("trial"), seed)
    joined = sizes.join(rates, F.col("source").eqNullSafe(F.col("of_source")))
    return joined.select("doc_id", "source", "size", "source_size", "target", copies.alias("copies"))


def mix_documents(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0, seed: int = 17) -> DataFrame:
    """The mix itself: every row of `docs` as often as `plan_mix` says, all columns kept.

    Only the rates per source are joined, so texts are not shuffled while they are few enough to broadcast.
    """
    rate, trial, of_source, copy = (free_name(docs, n) for n in ("rate", "trial", "of_source", "copy"))
    sizes = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    rates = source_rates(sizes, weights, share, most, seed).where("source_size > 0")
    rates = rates.select(F.col("source").alias(of_source), F.col("rate").alias(rate), F.col("trial").alias(trial))
    copies = (F.floor(rate) + _extra_copy(F.col(rate), F.col(trial), seed)).cast("int")
    joined = docs.join(rates, docs["source"].eqNullSafe(F.col(of_source)))
    return joined.withColumn(copy, F.explode(F.array_repeat(F.lit(0), copies))).select(*docs.columns)
