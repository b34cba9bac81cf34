"""Document fingerprints by one-permutation MinHash, with DataFrame functions alone.

The hashes of a text's five-word shingles are split once into bins by their
highest bits; each bin keeps its smallest hash.  An empty bin takes the value of
the full bin that comes first in a pseudo-random order of its own (optimal
densification), so any two texts fill it alike.  The lowest bits of each value are
stored; likeness is the share of equal values, corrected for those equal by chance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqferry.llm.columns import WORDS, free_name

SHINGLE = 5
BIN_BITS = 7  # 128 bins
LOW_BITS = 8  # two hexadecimal digits a bin


def with_fingerprint(df: DataFrame, text: str, fingerprint: str) -> DataFrame:
    """Adds the fingerprint of the column `text` as a string of 256 hexadecimal digits.

    Words are split at ASCII white space and compared without regard to the case of A-Z.  Fewer than five
    words count as one shingle; all texts without words have the same fingerprint, as null has.
    """
    # Each step is a column of its own: a lambda would otherwise evaluate the step before for every element.
    words, hashes, bins = (free_name(df, n) for n in ("words", "hashes", "bins"))
    lower = F.translate(F.coalesce(F.col(text), F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    word_hashes = F.transform(F.regexp_extract_all(lower, F.lit(WORDS), F.lit(0)), lambda w: F.xxhash64(w))

    def shingle(i: Column) -> Column:
        return F.xxhash64(*[F.get(F.col(words), i + k) for k in range(SHINGLE)])

    def bin_of(value: Column) -> Column:
        return F.shiftrightunsigned(value, 64 - BIN_BITS).cast("int")

    def first_of_bin(value: Column, i: Column) -> Column:
        return (i == 0) | (bin_of(value) != bin_of(F.get(F.col(hashes), i - 1)))

    def value_of(number: Column) -> Column:
        own = F.array_max(F.filter(F.col(bins), lambda v: bin_of(v) == number))
        # The full bin with the smallest hash of (empty bin, full bin); its place travels in the lowest bits.
        order = F.transform(F.col(bins), lambda v, i: F.shiftleft(F.hash(number, bin_of(v)).cast("long"), BIN_BITS + 1) + i)
        return F.coalesce(own, F.get(F.col(bins), F.array_min(order).bitwiseAND(F.lit((1 << (BIN_BITS + 1)) - 1)).cast("int")))

    def digits(number: Column) -> Column:
        return F.substring(F.hex(value_of(number).bitwiseAND(F.lit((1 << LOW_BITS) - 1)) + F.lit(1 << LOW_BITS)), 2, LOW_BITS // 4)

    stepped = df.withColumn(words, word_hashes)
    stepped = stepped.withColumn(hashes, F.sort_array(F.transform(F.sequence(F.lit(0), F.greatest(F.size(words) - SHINGLE, F.lit(0))), shingle)))
    stepped = stepped.withColumn(bins, F.filter(F.col(hashes), first_of_bin))
    joined = F.array_join(F.transform(F.sequence(F.lit(0), F.lit((1 << BIN_BITS) - 1)), digits), "")
    return stepped.withColumn(fingerprint, joined).drop(words, hashes, bins)


def likeness(one: Column, other: Column) -> Column:
    """Estimated Jaccard similarity (0 to 1) of the texts behind two fingerprints."""
    width, count = LOW_BITS // 4, 1 << BIN_BITS
    places = F.sequence(F.lit(0), F.lit(count - 1))
    equal = F.size(F.filter(places, lambda i: F.substr(one, i * width + 1, F.lit(width)) == F.substr(other, i * width + 1, F.lit(width))))
    chance = 2.0**-LOW_BITS
    return F.greatest(F.lit(0.0), (equal / count - chance) / (1 - chance))
