"""SimHash fingerprints of documents, and search within a Hamming radius.

The terms of a text are its pairs of neighbouring words. Each term has a 128-bit
hash, and every occurrence votes on each bit, so a term weighs as much as it
is frequent. The votes of two bits share one 64-bit sum (a text has fewer than
2^31 words), so 64 sums per text do all counting inside Spark's aggregation.

Fingerprints within the radius are found over permuted block tables: the bits
are cut into more blocks than the radius has bits, so two such fingerprints
agree in at least ``blocks - radius`` blocks. There is one table for each
choice of that many blocks, with those blocks as the key.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.common import SPACE

BITS = 128
#: Bits in which near fingerprints may differ.
RADIUS = 6
#: Blocks of 16 bits; 28 tables hold the choices of two that must agree.
BLOCKS = 8

_TWO_LANES = (1 << 32) | 1


def fingerprints(texts: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """``keys`` and ``fingerprint`` (32 hex digits) of every text.

    Equal texts have equal fingerprints. A null text counts as empty; a text
    without words has one empty term. Rows with equal keys count as one text,
    so keys should tell texts apart.
    """
    words = F.split(F.coalesce(F.col(text), F.lit("")), f"{SPACE}+")
    pairs = texts.select(*keys, words.alias("_words")).select(
        *keys, F.explode(F.arrays_zip(F.col("_words").alias("a"), F.expr("slice(_words, 2, size(_words))").alias("b"))).alias("_pair")
    )
    hashed = pairs.select(*keys, F.xxhash64("_pair.a", "_pair.b").alias("_h0"), F.xxhash64("_pair.b", F.lit(1), "_pair.a").alias("_h1"))
    votes = [
        F.sum(F.shiftright(f"_h{half}", bit).bitwiseAND(F.lit(_TWO_LANES))).alias(f"_v{half}_{bit}") for half in (0, 1) for bit in range(32)
    ]
    counted = hashed.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), *votes)

    def half(h: int) -> Column:
        bits = F.lit(0).cast("long")
        for bit in range(32):
            lanes = F.col(f"_v{h}_{bit}")
            for place, count in ((bit, lanes.bitwiseAND(F.lit(0xFFFFFFFF))), (bit + 32, F.shiftrightunsigned(lanes, 32))):
                bits = bits.bitwiseOR(F.when(2 * count > F.col("_n"), F.lit(1 << place if place < 63 else -(1 << 63))).otherwise(F.lit(0)))
        return F.lpad(F.lower(F.hex(bits)), 16, "0")

    return counted.select(*keys, F.concat(half(0), half(1)).alias("fingerprint"))


def _halves(fingerprint: Column) -> tuple[Column, Column]:
    """The two 64-bit halves, as signed numbers."""
    return tuple(
        F.shiftleft(F.conv(F.substring(fingerprint, at, 8), 16, 10).cast("long"), 32).bitwiseOR(F.conv(F.substring(fingerprint, at + 8, 8), 16, 10).cast("long"))
        for at in (1, 17)
    )


def distance(a: Column, b: Column) -> Column:
    """Number of bits in which two fingerprints differ."""
    return sum((F.bit_count(x.bitwiseXOR(y)) for x, y in zip(_halves(a), _halves(b))), F.lit(0))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal bits, from 0 to 1."""
    return 1 - distance(a, b) / F.lit(float(BITS))


def near_fingerprints(fingerprinted: DataFrame, queries: DataFrame, radius: int = RADIUS, blocks: int = BLOCKS) -> DataFrame:
    """All pairs (``query``, ``fingerprint``, ``distance``) within the radius.

    Both inputs have a column ``fingerprint``; equal ones are searched once, so
    large groups of copies cost one row. Every fingerprint that equals the
    query is among its results if the table has it.
    """
    if blocks <= radius or BITS % blocks:
        raise ValueError("blocks must be more than the radius and cut the bits evenly")
    width = BITS // blocks
    masks = [sum((1 << width) - 1 << width * k for k in chosen) for chosen in combinations(range(blocks), blocks - radius)]
    high_masks, low_masks = (F.array(*[F.lit(_signed(m >> shift)) for m in masks]) for shift in (64, 0))

    def dealt(rows: DataFrame) -> DataFrame:
        """One row per distinct fingerprint and table."""
        halves = [half.alias(name) for half, name in zip(_halves(F.col("fingerprint")), ("high", "low"))]
        return rows.select(*halves).distinct().select("high", "low", F.explode(F.array(*[F.lit(t) for t in range(len(masks))])).alias("table"))

    # both sides take their keys from the fingerprint where they need them, so that no key travels with the rows
    asked, there = dealt(queries).alias("q"), dealt(fingerprinted).alias("f")
    keys = [[F.col(f"{side}.high").bitwiseAND(high_masks[F.col(f"{side}.table")]), F.col(f"{side}.low").bitwiseAND(low_masks[F.col(f"{side}.table")])] for side in "qf"]
    differing = F.bit_count(F.col("q.high").bitwiseXOR(F.col("f.high"))) + F.bit_count(F.col("q.low").bitwiseXOR(F.col("f.low")))
    return (
        asked.join(there, (F.col("q.table") == F.col("f.table")) & (keys[0][0] == keys[1][0]) & (keys[0][1] == keys[1][1]))
        .select(_digits("q").alias("query"), _digits("f").alias("fingerprint"), differing.alias("distance"))
        .where(F.col("distance") <= radius)
        .distinct()
    )


def _signed(bits: int) -> int:
    """The lowest 64 bits as a signed number."""
    return (bits + (1 << 63)) % (1 << 64) - (1 << 63)


def _digits(side: str) -> Column:
    """A fingerprint's hexadecimal digits from its halves."""
    return F.lower(F.concat(*[F.lpad(F.hex(f"{side}.{half}"), 16, "0") for half in ("high", "low")]))
