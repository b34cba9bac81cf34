"""How corpus filters overlap: what each removes in every order, and what only it would remove.

Five filters judge whole texts: too few words, too repetitive, too many capitals, forbidden
characters, and copies of a text with a smaller doc_id.  A document fails a set of them, its
combination of bits.  All figures of all orders follow from how many documents have each of
the 32 combinations, so no order is ever run over the corpus.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqferry.llm.columns import WORDS

# One letter for each filter; the place of a letter is its bit.
FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")


def failed_filters(docs: DataFrame, fewest_words: int = 200, least_distinct: int = 50, most_capitals: int = 2, forbidden: str = "[#$%&*|]") -> DataFrame:
    """Bits of the filters that each text fails by itself (A to D), as doc_id, part, bits.

    The second and third limit are percentages, of distinct words and of capitals.  A null
    text counts as empty and a null source as the empty one.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.col("words")
    split = docs.select(F.col("doc_id").cast("long"), F.coalesce("source", F.lit("")).alias("part"), text.alias("text"),
                        F.regexp_extract_all(text, F.lit(f"({WORDS})")).alias("words"))
    fails = [
        F.size(words) < fewest_words,
        100 * F.size(F.array_distinct(words)) < least_distinct * F.size(words),
        100 * (F.length("text") - F.length(F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))) > most_capitals * F.length("text"),
        F.col("text").rlike(forbidden),
    ]
    bits = sum((F.when(f, 1 << place).otherwise(0) for place, f in enumerate(fails)), F.lit(0))
    return split.select("doc_id", "part", bits.alias("bits"))


def later_copies(docs: DataFrame) -> DataFrame:
    """doc_id of every document whose text also stands under a smaller doc_id.

    Of each distinct text only the smallest doc_id is looked up, found with partial sums before the
    shuffle, so a document meets one row at most, however many copies there are.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).withColumn("hash", F.xxhash64("text"))
    firsts = texts.groupBy(F.col("hash").alias("first_hash"), F.col("text").alias("first_text")).agg(F.min("doc_id").alias("first_id"))
    earlier = (F.col("hash") == F.col("first_hash")) & (F.col("text") == F.col("first_text")) & (F.col("first_id") < F.col("doc_id"))
    return texts.join(firsts, earlier, "left_semi").select("doc_id")


def count_combinations(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents per part and combination of failed filters: part, bits, docs, good, toxic.

    `labels` (doc_id, quality, toxic) may cover any share of the documents.  Rows that repeat a doc_id
    count as one document, which fails what any of them fails.
    """
    none = F.lit(False)
    own = failed_filters(docs).select("doc_id", "part", "bits", none.alias("good"), none.alias("toxic"))
    copies = later_copies(docs).select("doc_id", F.lit(None).cast("string").alias("part"), F.lit(COPY).alias("bits"), none.alias("good"), none.alias("toxic"))
    labelled = labels.select(F.col("doc_id").cast("long"), F.lit(None).cast("string").alias("part"), F.lit(0).alias("bits"),
                             F.coalesce(F.col("quality") == 1, none).alias("good"), F.coalesce(F.col("toxic") == 1, none).alias("toxic"))
    every = own.unionByName(copies).unionByName(labelled).groupBy("doc_id").agg(
        F.max("part").alias("part"), F.bit_or("bits").alias("bits"), F.max("good").alias("good"), F.max("toxic").alias("toxic"))
    return every.where(F.col("part").isNotNull()).groupBy("part", "bits").agg(
        F.count(F.lit(1)).alias("docs"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What every filter does at every step of all orders, one row per part, filter_order and step.

    Counts: kept after the step, removed in it, redundant (failing its filter, but removed earlier),
    unique_fails (failing no other filter), good_lost and toxic_lost of the removed ones, and
    shapley, what the filter removes summed over all orders.  An empty table gives no rows.
    """
    steps = []
    for order in map("".join, permutations(FILTERS)):
        before = 0
        for step, letter in enumerate(order, 1):
            own = 1 << FILTERS.index(letter)
            steps.append(f"('{order}', {step}, {before}, {own})")
            before |= own
    combinations = count_combinations(docs, labels)
    # Every part has at most 32 combinations; each meets the fixed list of steps.
    listed = F.expr(f"inline(array({', '.join(f'struct{s}' for s in steps)}))").alias("filter_order", "step", "before", "own")
    met = combinations.select("*", listed)
    fails, survived = F.col("bits").bitwiseAND(F.col("own")) != 0, F.col("bits").bitwiseAND(F.col("before")) == 0
    total = lambda condition, of="docs": F.sum(F.when(condition, F.col(of)).otherwise(0))
    # A document failing m filters is removed by each of them in one m-th of the orders.
    turns = F.lit(len(steps) // len(FILTERS)) / F.bit_count("bits")
    return met.groupBy("part", "filter_order", "step").agg(
        total(survived & ~fails).alias("kept"),
        total(survived & fails).alias("removed"),
        total(~survived & fails).alias("redundant"),
        total(F.col("bits") == F.col("own")).alias("unique_fails"),
        total(survived & fails, "good").alias("good_lost"),
        total(survived & fails, "toxic").alias("toxic_lost"),
        F.sum(F.when(fails, F.col("docs") * turns.cast("long")).otherwise(0)).alias("shapley"),
    )
