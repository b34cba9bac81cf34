"""Exact de-duplication by deterministic block naming.

Texts are compared without white space.  Each is cut into blocks of fixed
size; sorting all blocks gives equal blocks one integer name.  Adjacent names
are then named as pairs, again and again, until one name is left per
document.  Different texts never share a name, as no hash decides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqferry.llm.columns import SPACES, free_name
from seqferry.session import new_work_dir

BLOCK = 4096


def _name(nodes: DataFrame, keys: list[str]) -> DataFrame:
    """Adds `name`: the first place (`at`) at which the same keys stand anywhere.

    The grouping combines equal keys before the shuffle and the join may split
    a large key, so a block that fills a third of the corpus does no harm.
    """
    names = nodes.groupBy(*[F.col(k).alias(f"{k}_named") for k in keys]).agg(F.min("at").alias("name"))
    same = [F.col(k) == F.col(f"{k}_named") for k in keys]
    return nodes.join(names, same).drop(*keys, *[f"{k}_named" for k in keys])


def name_documents(docs: DataFrame, block: int = BLOCK) -> DataFrame:
    """One row per document with its identity: equal (rounds, name) if and only if the texts are equal.

    Columns: doc_id, n_chars (of the original text), text_sha256 (of the text
    without white space), text_hash (of the original text), at (a number of
    the row), rounds, name.  A null text counts as empty; repeated rows get rows of their own.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "block-names")
    text = F.coalesce(F.col("text"), F.lit(""))
    bare = docs.select(F.col("doc_id").cast("long"), F.length(text).cast("long").alias("n_chars"), F.xxhash64(text).alias("text_hash"),
                       F.regexp_replace(text, SPACES, "").alias("bare"))
    cut = F.regexp_extract_all("bare", F.lit(f"(?s).{{1,{block}}}"), F.lit(0))
    blocks = bare.select("doc_id", "n_chars", "text_hash", F.sha2("bare", 256).alias("text_sha256"), F.posexplode_outer(cut).alias("place", "block"))
    blocks = blocks.select("doc_id", "n_chars", "text_hash", "text_sha256", F.coalesce("place", F.lit(0)).alias("place"),
                           F.coalesce("block", F.lit("")).alias("block"), F.monotonically_increasing_id().alias("at"))
    # `at` rises along a document's blocks, so its first block's number stands for the document.
    named = _name(blocks, ["block"]).withColumn("doc", F.col("at") - F.col("place"))
    named.write.parquet(f"{folder}/0")
    level = spark.read.parquet(f"{folder}/0")
    facts = level.where("place = 0").select("doc_id", "n_chars", "text_hash", "text_sha256", "doc")
    nodes, done, rounds = level.select("doc", "place", "at", "name"), [], 0
    while True:
        parts = nodes.groupBy("doc").agg(F.max("place").alias("last"))
        single = parts.where("last = 0").select("doc")
        done.append(nodes.join(single, "doc", "left_semi").select("doc", "name", F.lit(rounds).alias("rounds")))
        if nodes.where("place > 0").isEmpty():
            break
        rounds += 1
        longer = nodes.join(parts.where("last > 0").select("doc"), "doc", "left_semi")
        side = F.col("place") % 2
        pairs = longer.groupBy("doc", F.floor(F.col("place") / 2).alias("place")).agg(
            F.min("at").alias("at"), F.max(F.when(side == 0, F.col("name"))).alias("left"), F.coalesce(F.max(F.when(side == 1, F.col("name"))), F.lit(-1)).alias("right"))
        _name(pairs, ["left", "right"]).write.parquet(f"{folder}/{rounds}")
        nodes = spark.read.parquet(f"{folder}/{rounds}")
    names = done[0]
    for more in done[1:]:
        names = names.unionByName(more)
    return facts.join(names, "doc").withColumnRenamed("doc", "at")


def find_exact_copies(docs: DataFrame, block: int = BLOCK) -> DataFrame:
    """Which row stays of each group of equal texts: the one with the most characters, then the smallest doc_id.

    One row per document, dropped ones too: doc_id, n_chars, text_hash, keep_id,
    group_size, kept, text_sha256.  Of rows that are equal in everything, one stays.
    """
    named = name_documents(docs, block)
    groups = named.groupBy(F.col("rounds").alias("of_rounds"), F.col("name").alias("of_name")).agg(
        F.min(F.struct((-F.col("n_chars")).alias("fewer"), "doc_id", "at")).alias("keep"), F.count(F.lit(1)).alias("group_size"))
    joined = named.join(groups, (F.col("name") == F.col("of_name")) & (F.col("rounds") == F.col("of_rounds")))
    return joined.select("doc_id", "n_chars", "text_hash", F.col("keep.doc_id").alias("keep_id"), "group_size", (F.col("at") == F.col("keep.at")).alias("kept"), "text_sha256")


def drop_exact_copies(docs: DataFrame, block: int = BLOCK) -> DataFrame:
    """`docs` without the copies that `find_exact_copies` drops; columns unchanged."""
    of_kept, hash_kept = free_name(docs, "kept_id"), free_name(docs, "kept_hash")
    kept = find_exact_copies(docs, block).where("kept").select(F.col("doc_id").alias(of_kept), F.col("text_hash").alias(hash_kept))
    text_hash = F.xxhash64(F.coalesce(docs["text"], F.lit("")))
    stay = docs.join(kept, docs["doc_id"].cast("long").eqNullSafe(F.col(of_kept)) & (text_hash == F.col(hash_kept)), "left_semi")
    return stay.dropDuplicates(["doc_id", "text"])
