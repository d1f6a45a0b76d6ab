"""Small tables for the tests of the corpus operators.

All texts are made up for the tests; names, numbers and credentials in them
belong to nobody.
"""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"

# Made-up syllables, so that no text of the tests reads like a real one.
SYLLABLES = "ba ke li mo nu ra se ti vo zu dra fle gri plo stu".split()


def prose(seed: int, n_words: int) -> str:
    """Repeatable made-up prose with lines of twelve words."""
    chance = random.Random(seed)
    words = ["".join(chance.choices(SYLLABLES, k=chance.randint(1, 3))) for _ in range(n_words)]
    lines = [" ".join(words[i:i + 12]) + "." for i in range(0, n_words, 12)]
    return "\n".join(lines)


def documents(spark: SparkSession, texts: list[str | None], sources: list[str | None] | None = None) -> DataFrame:
    sources = sources or ["web"] * len(texts)
    return spark.createDataFrame(
        [(i, t, "en", s, None if t is None else len(t)) for i, (t, s) in enumerate(zip(texts, sources))], DOCUMENTS
    )


def keyed(docs: DataFrame) -> DataFrame:
    return docs.selectExpr("doc_id AS id", "text")


# Texts that operators meet besides ordinary ones: missing, empty, blank,
# characters outside the basic plane, no line break in a very long word.
ODD_TEXTS = [None, "", " \n\t ", "\U0001F600 one été two", "x" * 50_000, "same text twice", "same text twice"]
