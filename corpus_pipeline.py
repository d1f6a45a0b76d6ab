"""Prepares the ``documents`` table for training, stage by stage.

Each stage reads what the one before it kept, written as Parquet in between.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogline.llm import decontamination, mixing, near_duplicates, pii, quality_classifier
from smogline.llm.common import corpus_table, stored


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts.  It learns from the whole
    corpus and its labels."""
    model = quality_classifier.train(
        corpus_table(spark, tables_dir).select("doc_id", "text"), corpus_table(spark, tables_dir, "labels")
    )
    return docs.where(quality_classifier.quality_score(model, docs["text"]) >= quality_classifier.THRESHOLD)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest
    id, a missing id last.  Ids may repeat, so the text tells documents apart."""
    text_hash = F.xxhash64(docs["text"])
    groups = near_duplicates.near_duplicate_groups(
        docs.select(F.col("doc_id").alias("id"), text_hash.alias("text_hash"), "text")
    )
    first = F.min(F.struct(F.col("id").isNull(), F.col("id").alias("_id"), F.col("text_hash").alias("_hash"))).alias("first")
    chosen = groups.groupBy("group").agg(first).select("first._id", "first._hash")
    kept = docs.join(chosen, docs["doc_id"].eqNullSafe(chosen["_id"]) & (text_hash == chosen["_hash"]), "left_semi")
    return kept.dropDuplicates(["doc_id", "text"])


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str,
                            min_words: int = decontamination.MIN_WORDS) -> DataFrame:
    """Documents that hold no benchmark passage of ``min_words`` words or more;
    shorter ones are everyday phrases that many documents share."""
    found = decontamination.overlaps(
        docs.select(F.col("doc_id").alias("id"), "text"), corpus_table(spark, tables_dir, "benchmark")
    )
    return decontamination.without_overlaps(docs, found.where(F.col("item_words") >= min_words))


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    clean = docs.withColumn("text", pii.redacted("text"))
    return clean.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else clean


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix takes them."""
    rows = docs.select(F.col("doc_id").alias("id"), "source", "text")
    copies = mixing.mix(rows).where("copies > 0").groupBy(F.col("id").alias("_id"), F.col("text_hash").alias("_hash")).agg(
        F.max("copies").cast("int").alias("_copies")
    )
    same = docs["doc_id"].eqNullSafe(copies["_id"]) & (F.xxhash64(docs["text"]) == copies["_hash"])
    row = F.struct(*[docs[c] for c in docs.columns])
    return docs.join(copies, same).select(F.explode(F.array_repeat(row, copies["_copies"])).alias("row")).select("row.*")


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("personal data", redact_personal_data),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents left after all stages."""
    docs = corpus_table(spark, tables_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
