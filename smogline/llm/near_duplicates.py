"""Near-duplicate documents by SimHash and meet-in-the-middle ball hashing.

A 64-bit fingerprint sums up the word shingles of a text.  Two fingerprints
that differ in at most ``MAX_BITS`` bits have a common variant within half that
distance of both.  So every fingerprint emits all its variants within half the
distance, rows are shuffled on the variant, and fingerprints that meet at a
variant belong to one group: any two of them are within the distance.  A variant
gathers only fingerprints around it, so no more can meet there than a
fingerprint has variants, and no pairs are formed.

Most fingerprints have no neighbour, and a lossless filter spares them the
emission.  Of three parts of the bits, one holds at least a third of the
differences, so the others differ in at most two bits.  With that part left
out, variants within one bit suffice to meet.  Fingerprints that meet no other
in this way have no link.

Documents without words have fingerprint zero.  Rows with a null id get a
fingerprint and take part in links, but never name a group unless no member has
an id.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from smogline.llm.common import corpus_table, stored

SHINGLE_WORDS = 4
MAX_BITS = 4
BITS = 64
SEED = 42


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Fingerprint of a text as a signed 64-bit number.

    ASCII letters are lower-cased and words are split at ASCII white space, as
    ``bytes.lower`` and ``bytes.split`` do.  A bit is set when more than half
    of the shingle hashes have it."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate(([0], ends[:-1]))
    size = min(shingle_words, len(words))
    spans = zip(starts.tolist(), (ends[size - 1:] - 1).tolist())
    votes, n = np.zeros(BITS, dtype=np.int64), len(words) - size + 1
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans), dtype=">u8", count=n)
    for part in np.array_split(hashes, n // 65536 + 1):
        votes += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > n).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``fingerprint`` of ``docs`` (``id``, ``text``) in place of the text."""
    @F.pandas_udf("long")
    def of_texts(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return docs.withColumn("fingerprint", of_texts("text")).drop("text")


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _flips(positions: range | list[int], most: int) -> list[int]:
    """Bit patterns with at most ``most`` of the given positions set."""
    return [
        _signed(reduce(lambda mask, bit: mask | (1 << bit), chosen, 0))
        for count in range(most + 1) for chosen in combinations(positions, count)
    ]


def _may_have_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """The distinct ``fingerprint`` values that may have a neighbour."""
    rest_bits = max_bits - -(-max_bits // 3)
    keys = []
    for part in range(3):
        kept = [bit for bit in range(BITS) if bit % 3 != part]
        keep = _signed(sum(1 << bit for bit in kept))
        keys += [(keep, flip) for flip in _flips(kept, -(-rest_bits // 2))]
    spread = F.explode(F.array(*[F.struct(F.lit(k).alias("keep"), F.lit(f).alias("flip")) for k, f in keys]))
    variants = prints.select("fingerprint", spread.alias("v")).select(
        "fingerprint", F.col("fingerprint").bitwiseAND(F.col("v.keep")).bitwiseXOR(F.col("v.flip")).alias("variant")
    )
    meeting = Window.partitionBy("variant")
    return (
        variants.withColumn("low", F.min("fingerprint").over(meeting))
        .withColumn("high", F.max("fingerprint").over(meeting))
        .where(F.col("low") != F.col("high"))
        .select("fingerprint")
        .distinct()
    )


def _roots(parents: DataFrame) -> DataFrame:
    """Follows ``parent`` of each ``child`` to its root.  Each round doubles the
    steps that a row has gone."""
    while True:
        further = parents.toDF("parent", "grandparent")
        parents = stored(parents.join(further, "parent", "left").select(
            "child", F.coalesce("grandparent", "parent").alias("parent"), F.col("grandparent").isNotNull().alias("moved")
        ), "near-roots")
        moved = not parents.where("moved").isEmpty()
        parents = parents.select("child", "parent")
        if not moved:
            return parents


def linked_groups(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Groups of distinct fingerprints connected by links of at most
    ``max_bits`` bits: ``fingerprint`` and ``group``, for those that may have a
    link.

    In each round every group joins the smallest group that it meets at any
    variant.  That is one row per group, however many members meet, and at
    least halves the number of groups that still have a neighbour."""
    flips = _flips(range(BITS), max_bits // 2)
    groups = stored(_may_have_links(prints, max_bits), "near-candidates").withColumn("group", F.col("fingerprint"))
    while True:
        variants = groups.select("fingerprint", "group", F.explode(F.lit(flips)).alias("flip")).select(
            "group", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("variant")
        )
        met = variants.withColumn("smallest", F.min("group").over(Window.partitionBy("variant")))
        parents = stored(
            met.where(F.col("group") != F.col("smallest")).groupBy(F.col("group").alias("child"))
            .agg(F.min("smallest").alias("parent")),
            "near-parents",
        )
        if parents.isEmpty():
            return groups
        groups = stored(
            groups.join(_roots(parents), F.col("group") == F.col("child"), "left")
            .select("fingerprint", F.coalesce("parent", "group").alias("group")),
            "near-groups",
        )


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of ``docs`` (``id``, ``text`` and any others) without the text
    and with ``fingerprint``, ``group`` (a fingerprint that names the group)
    and ``component_id`` (the smallest id of the group)."""
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    first = stored(prints.groupBy("fingerprint").agg(F.min("id").alias("first_id")), "distinct-fingerprints")
    groups = linked_groups(first.select("fingerprint"), max_bits)
    grouped = first.join(groups, "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("group", "fingerprint").alias("group")
    )
    smallest = grouped.groupBy("group").agg(F.min("first_id").alias("component_id"))
    # Stored apart, so that the join may split a fingerprint that very many texts share.
    named = stored(grouped.join(smallest, "group").select("fingerprint", "group", "component_id"), "near-names")
    return prints.join(named, "fingerprint")


def near_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its fingerprint in hexadecimal and its group."""
    docs = corpus_table(spark, tables_dir).select(F.col("doc_id").alias("id"), "text")
    return near_duplicate_groups(docs).select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
