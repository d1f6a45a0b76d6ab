"""Spelling variants of the words of a corpus.

Two words are near if one inserted, deleted or replaced character turns one into
the other.  That changes the letter counts of a word by a squared distance of at
most two.  Words are dealt into blocks by length, and one matrix product of
the letter counts of two blocks gives all distances between them.  Only blocks of
equal or adjacent length are compared, there only words whose letters fall into a
few classes alike, and only the few pairs within the distance are looked at letter
by letter.

The usual form of a word is its most frequent near word, if that is much more
frequent; forms are followed to the last one, the root.

Null texts have no words.  Repeated rows count as often as they occur.  Of
equally frequent forms the first in code-point order is taken.  An empty table has
no words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smogline.llm.common import LOWER, UPPER, corpus_table, stored, words_of

# Letters of Western European languages.
WORD = r"[A-Za-zÀ-ÿ]+"
MIN_CHARS, MIN_COUNT = 6, 5
# How much more frequent a form must be than the word it stands for.
FORM_RATIO = 5
# Words in a block, and rows of a block multiplied at a time.
BLOCK_WORDS, ROWS = 16_384, 512
# Classes of letters whose totals are compared before the letters themselves.
CLASSES = 4

CELL = ["length", "block", "other_length", "other_block"]


def words_in(docs: DataFrame) -> DataFrame:
    """Every word of ``docs`` (``id``, ``text``) with its ``id``; A-Z are
    lower-cased."""
    return docs.select("id", F.explode(words_of(F.col("text"), WORD)).alias("word")).select(
        "id", F.translate("word", UPPER, LOWER).alias("word"))


def letter_counts(words: list[str]) -> np.ndarray:
    """How often each letter that occurs at all stands in each word."""
    codes = np.frombuffer("".join(words).encode("utf-32-le"), dtype="<u4")
    letters, column = np.unique(codes, return_inverse=True)
    row = np.repeat(np.arange(len(words)), [len(w) for w in words])
    counts = np.bincount(row * len(letters) + column, minlength=len(words) * len(letters))
    # Products of counts stay whole numbers in 32 bits up to this length.
    exact = np.float32 if max(map(len, words), default=0) < 4000 else np.float64
    return counts.reshape(len(words), len(letters)).astype(exact)


def one_edit_apart(a: str, b: str) -> bool:
    """Whether one edit turns ``a`` into ``b``, which is as long or one longer."""
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and a[at + (len(a) == len(b)):] == b[at + 1:]


def distance_factors(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two matrices whose product holds all squared distances between rows."""
    squares, ones = (counts * counts).sum(axis=1, keepdims=True), np.ones((len(counts), 1), counts.dtype)
    return np.hstack([counts, squares, ones]), np.hstack([-2 * counts, ones, squares])


def near_in(left: list[str], right: list[str]) -> Iterator[tuple[int, int]]:
    """Places of the near words in two blocks, each of words of one length;
    those of ``right`` are as long as those of ``left`` or one longer.

    Letters are dealt into a few classes.  An edit adds one letter to a class or
    moves one between two, so a word is compared only with those whose class
    totals differ like that."""
    counts = letter_counts(left + right)
    by_use = np.argsort(-counts.sum(axis=0), kind="stable")
    classes = np.zeros((counts.shape[1], CLASSES), dtype=counts.dtype)
    classes[by_use, np.arange(counts.shape[1]) % CLASSES] = 1
    totals = (counts @ classes).astype(int)
    rows, columns = distance_factors(counts)
    rows, columns = rows[:len(left)], columns[len(left):]

    def groups(part: np.ndarray) -> dict[tuple, np.ndarray]:
        order = np.lexsort(part.T)
        cuts = np.flatnonzero((np.diff(part[order], axis=0) != 0).any(axis=1)) + 1
        return {tuple(part[places[0]].tolist()): places for places in np.split(order, cuts)}

    units = np.eye(CLASSES, dtype=int)
    added = [units[i] for i in range(CLASSES)]
    moved = [np.zeros(CLASSES, dtype=int), *[units[i] - units[j] for i in range(CLASSES) for j in range(CLASSES) if i != j]]
    steps = moved if len(left[0]) == len(right[0]) else added
    others = groups(totals[len(left):])
    for total, places in groups(totals[:len(left)]).items():
        found = [others[key] for key in (tuple((step + total).tolist()) for step in steps) if key in others]
        if not found:
            continue
        beside = np.concatenate(found)
        compared = columns[beside].T
        for first in range(0, len(places), ROWS):
            own = places[first:first + ROWS]
            for i, j in np.argwhere(rows[own] @ compared <= 2).tolist():
                if one_edit_apart(left[own[i]], right[beside[j]]):
                    yield own[i], beside[j]


def _near_in_cell(cell: pd.DataFrame) -> pd.DataFrame:
    left, right = cell[cell["left"]], cell[~cell["left"]]
    same = cell["length"].iloc[0] == cell["other_length"].iloc[0] and cell["block"].iloc[0] == cell["other_block"].iloc[0]
    right = left if same else right
    words, others = left["word"].tolist(), right["word"].tolist()
    pairs = np.array(list(near_in(words, others)) if words and others else [], dtype=int).reshape(-1, 2)
    a, b = left.iloc[pairs[:, 0]].reset_index(), right.iloc[pairs[:, 1]].reset_index()
    found = pd.DataFrame({"word": a["word"], "other": b["word"], "other_n": b["n"]})
    if same:
        return found
    return pd.concat([found, pd.DataFrame({"word": b["word"], "other": a["word"], "other_n": a["n"]})])


def near_words(words: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Near words among distinct ``words`` (``word``, ``n``), each pair both
    ways: ``word``, ``other``, ``other_n``."""
    sized = words.select("word", "n", F.char_length("word").alias("length"))
    blocks = sized.groupBy("length").agg(F.ceil(F.count(F.lit(1)) / block_words).cast("int").alias("blocks"))

    def beside(step: int, name: str) -> DataFrame:
        return blocks.select((F.col("length") + step).alias("length"), F.col("blocks").alias(name))

    plan = blocks.join(beside(-1, "longer"), "length", "left").join(beside(1, "shorter"), "length", "left").na.fill(0)
    placed = sized.join(plan, "length").withColumn("own", F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int"))

    def cells(count: Column, cell) -> Column:
        numbers = F.filter(F.sequence(F.lit(0), F.greatest(count, F.lit(1)) - 1), lambda i: i < count)
        return F.transform(numbers, lambda i: F.struct(*[x.cast("int").alias(c) for x, c in zip(cell(i), CELL)],
                                                       cell(i)[4].alias("left")))

    length, own = F.col("length"), F.col("own")
    meetings = F.concat(
        cells(F.col("blocks"), lambda i: (length, F.least(i, own), length, F.greatest(i, own), own <= i)),
        cells(F.col("longer"), lambda i: (length, own, length + 1, i, F.lit(True))),
        cells(F.col("shorter"), lambda i: (length - 1, i, length, own, F.lit(False))),
    )
    met = placed.select("word", "n", F.explode(meetings).alias("c")).select("word", "n", "c.*")
    return met.groupBy(*CELL).applyInPandas(_near_in_cell, "word string, other string, other_n long")


def roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, where following ``form`` ends.  Each round doubles
    the steps taken; forms grow ever more frequent, so there is no circle."""
    steps = forms.select("word", F.col("form").alias("root"))
    while True:
        further = steps.toDF("root", "further")
        steps = stored(steps.join(further, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "word-roots")
        if steps.where("moved").isEmpty():
            return steps.drop("moved")
        steps = steps.drop("moved")


def spelling_variants(words: DataFrame, min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT,
                      form_ratio: float = FORM_RATIO) -> DataFrame:
    """The distinct values of ``words.word`` that are long and frequent enough.

    Returns ``word``, ``form`` (null for the usual spelling), ``root`` (the word
    itself without a form), ``n``, ``n_near`` (number of near words) and
    ``form_n``."""
    counted = stored(
        words.where(F.char_length("word") >= min_chars).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= min_count), "word-counts")
    best = F.min(F.struct((-F.col("other_n")).alias("order"), F.col("other").alias("form")))
    near = near_words(counted).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    has_form = -F.col("best.order") >= form_ratio * F.col("n")
    formed = stored(counted.join(near, "word", "left").select(
        "word", F.when(has_form, F.col("best.form")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(has_form, -F.col("best.order")).alias("form_n"),
    ), "word-forms")
    return formed.join(roots(formed.where("form IS NOT NULL")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spelling variants of the words of all documents."""
    return spelling_variants(words_in(corpus_table(spark, tables_dir).select(F.col("doc_id").alias("id"), "text")))
