"""Finding benchmark passages in training documents with spaced seeds.

A seed hashes the words of a text at the positions a fixed mask keeps and
ignores the others, so a passage still hits where words were replaced.  Test
and training seeds are joined; around each hit the words of the passage and of
the document are aligned and compared.  An overlap counts when a window of
``WINDOW`` aligned words holds at most ``MAX_CHANGED`` differing words.  The
masks hit every such window, whatever positions differ.

Passages shorter than a window are compared as a whole, with more masks; those
under ``MIN_WORDS`` words must stand word for word.  A passage of one or two
common words is therefore found in many documents.  In scripts written without
spaces each character is a word.  Null and empty texts match nothing.  Rows that
repeat a passage or document give one result per pair of ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smogline.llm.common import PLAIN_WORD, broadcast_if_small, corpus_table, stored, words_of

MASKS = ((0, 1, 2, 3, 4), (0, 1, 3, 5, 6))
# Also used for passages shorter than a window.
SHORT_MASKS = ((0, 1, 4, 5), (0, 2, 3, 5))
WINDOW = 12
MAX_CHANGED = 2
MIN_WORDS = 8
# Rows of narrow, fixed-width tables that may be broadcast (about 50 bytes each).
BROADCAST_ROWS = 500_000

# Thai, Lao, Tibetan, Burmese, Khmer, Japanese and Chinese characters, and the
# punctuation of the last two.
UNSPACED = r"\x{0E00}-\x{0FFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3005}-\x{3007}\x{3040}-\x{30FF}" \
           r"\x{3400}-\x{4DBF}\x{4E00}-\x{9FFF}\x{F900}-\x{FAFF}\x{20000}-\x{3FFFF}"
UNSPACED_MARKS = r"\x{3000}-\x{3004}\x{3008}-\x{3020}\x{FF01}-\x{FF0F}\x{FF1A}-\x{FF20}"
WORD = rf"{PLAIN_WORD[:-2]}{UNSPACED}{UNSPACED_MARKS}]+|[{UNSPACED}]"


def _plain_words(text: Column) -> Column:
    return words_of(F.lower(text), WORD)


def _seeds(rows: DataFrame, masks: tuple[tuple[int, ...], ...], *keys: str) -> DataFrame:
    """One row per mask and word position of ``w``: keys, ``pos``, ``seed``."""
    span = max(m[-1] for m in masks) + 1
    shifted = [F.col("w").alias("w0")] + [
        F.slice("w", F.lit(k + 1), F.greatest(F.size("w"), F.lit(1))).alias(f"w{k}") for k in range(1, span)
    ]
    placed = rows.select(*keys, F.posexplode(F.arrays_zip(*shifted)).alias("pos", "at"))
    seeds = [
        F.when(F.col(f"at.w{mask[-1]}").isNotNull(), F.xxhash64(F.lit(sum(1 << k for k in mask)), *[F.col(f"at.w{k}") for k in mask]))
        for mask in masks
    ]
    return placed.select(*keys, "pos", F.explode(F.array(*seeds)).alias("seed")).where(F.col("seed").isNotNull())


def overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Passages of ``benchmark`` (``item_id``, ``text``) found in ``docs``
    (``id``, ``text``).

    Returns one row per pair: ``id``, ``text_hash`` (xxHash64 of the document),
    ``item_id``, ``start`` (word of the document aligned with the passage's
    first), ``item_words`` and ``same_words``, for the best alignment."""
    items = benchmark.select("item_id", _plain_words(F.col("text")).alias("w")).where(F.size("w") > 0)
    items = stored(items.select("item_id", F.xxhash64("w").alias("item_hash"), "w", F.size("w").alias("item_words")),
                   "benchmark-items")
    short = sorted(row[0] for row in items.select("item_words").where(F.col("item_words") < WINDOW).distinct().collect())
    masks = MASKS + (SHORT_MASKS if short and short[-1] >= MIN_WORDS else ())
    keys = ("item_id", "item_hash", "item_words")
    item_seeds = _seeds(items.where(F.col("item_words") >= WINDOW), MASKS, *keys)
    if len(masks) > len(MASKS):
        item_seeds = item_seeds.union(_seeds(items.where(F.col("item_words").between(MIN_WORDS, WINDOW - 1)), masks, *keys))
    for length in (n for n in short if n < MIN_WORDS):
        whole = tuple(range(length))
        item_seeds = item_seeds.union(_seeds(items.where(F.col("item_words") == length), (whole,), *keys))
        masks += () if whole in masks else (whole,)
    item_seeds = item_seeds.withColumnRenamed("pos", "item_pos")
    item_seeds = broadcast_if_small(stored(item_seeds, "benchmark-seeds"), BROADCAST_ROWS)

    keyed = docs.select("id", F.xxhash64("text").alias("text_hash"), "text")
    doc_seeds = _seeds(keyed.select("id", "text_hash", _plain_words(F.col("text")).alias("w")), masks, "id", "text_hash")
    hits = (
        doc_seeds.join(item_seeds, "seed")
        .select("id", "text_hash", "item_id", "item_hash", "item_words", (F.col("pos") - F.col("item_pos")).alias("start"))
        .distinct()
    )
    # Alignments of one document never exceed its words times the passages it holds.
    hit_docs = hits.groupBy(F.col("id").alias("hit_id"), F.col("text_hash").alias("hit_hash")).agg(
        F.collect_list(F.struct("item_id", "item_hash", "item_words", "start")).alias("hits")
    )
    hit_docs = stored(hit_docs, "benchmark-hits")
    # A document may have any number of hits, so these are what is counted.
    if (hit_docs.agg(F.sum(F.size("hits"))).first()[0] or 0) <= BROADCAST_ROWS // 10:
        hit_docs = F.broadcast(hit_docs)

    same = F.col("id").eqNullSafe(F.col("hit_id")) & (F.col("text_hash") == F.col("hit_hash"))
    words = keyed.join(hit_docs, same).select("id", "text_hash", "hits", _plain_words(F.col("text")).alias("w"))
    aligned = words.select("id", "text_hash", F.explode(F.transform("hits", lambda h: F.struct(
        h["item_id"].alias("item_id"), h["item_hash"].alias("item_hash"), h["start"].alias("start"),
        F.slice("w", F.greatest(h["start"], F.lit(0)) + 1,
                h["item_words"] + F.least(h["start"], F.lit(0))).alias("doc_part"),
    ))).alias("h")).select("id", "text_hash", "h.*")
    passages = items.withColumnRenamed("item_id", "passage_id")
    compared = aligned.join(
        passages, F.col("item_id").eqNullSafe(F.col("passage_id")) & (aligned["item_hash"] == passages["item_hash"])
    ).select(
        "id", "text_hash", "item_id", "start", "item_words",
        F.zip_with(
            "doc_part",
            F.slice("w", F.greatest(-F.col("start"), F.lit(0)) + 1, F.greatest(F.size("doc_part"), F.lit(0))),
            lambda a, b: F.when(a == b, 1).otherwise(0),
        ).alias("equal"),
    )
    window = F.least(F.lit(WINDOW), F.col("item_words"))
    changes = F.when(F.col("item_words") < MIN_WORDS, 0).otherwise(MAX_CHANGED)
    close = F.exists(
        F.sequence(F.lit(1), F.size("equal") - window + 1),
        lambda i: F.aggregate(F.slice("equal", i, window), F.lit(0), lambda n, x: n + x) >= window - changes,
    )
    verified = compared.where((F.size("equal") >= window)).where(close).withColumn(
        "same_words", F.aggregate("equal", F.lit(0), lambda n, x: n + x)
    )
    best = F.max_by(F.struct("start", "item_words", "same_words"), F.struct("same_words", -F.col("start"))).alias("best")
    return verified.groupBy("id", "text_hash", "item_id").agg(best).select("id", "text_hash", "item_id", "best.*")


def without_overlaps(docs: DataFrame, found: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` in which no passage was found."""
    leaked = found.select(F.col("id").alias("_leaked_id"), F.col("text_hash").alias("_leaked_hash")).distinct()
    return docs.join(
        leaked,
        docs[id_col].eqNullSafe(leaked["_leaked_id"]) & (F.xxhash64(docs[text_col]) == leaked["_leaked_hash"]),
        "left_anti",
    )


def benchmark_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document that holds a benchmark passage, with the passage."""
    docs = corpus_table(spark, tables_dir).select(F.col("doc_id").alias("id"), "text")
    found = overlaps(docs, corpus_table(spark, tables_dir, "benchmark"))
    return found.select(F.col("id").alias("doc_id"), "item_id", "start", "item_words", "same_words")
