"""Finding license notices by diagonal voting.

Every rolling word pair of a text is hashed and joined to the positions that
the pair has in known notices.  A notice that stands in a text puts its hits on
one diagonal (text position minus notice position).  Hits are counted by
diagonal, neighbouring diagonals are merged so that an added or missing word
does not hide a notice, and a match counts when enough of the notice's pairs
are covered.  Word pairs are compared word by word after the hash join.

Null and empty texts have no words and no labels.  Repeated rows and ids keep
one result per row.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from smogline.llm.common import LOWER, PLAIN_WORD, UPPER, corpus_table, words_of


class Notice(NamedTuple):
    """Words of a notice, two at least and up to a whole license.  A ``phrase``
    must stand word for word; other notices may differ in some words."""

    label: str
    words: str
    phrase: bool = False


PHRASES = (
    Notice("gpl", "gnu general public license", True),
    Notice("apache", "apache license", True),
    Notice("cc-by", "cc by", True),
    Notice("mit", "mit license", True),
)
# Opening words of common notices and longer passages that stand without them,
# as their licenses publish them.
NOTICES = PHRASES + (
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    Notice("mpl", "this source code form is subject to the terms of the mozilla public license"),
    Notice("cc-by", "this work is licensed under a creative commons attribution international license"),
    Notice("proprietary", "all rights reserved no part of this publication may be reproduced"),
    Notice("mit", "to deal in the software without restriction including without limitation the rights to use copy modify "
                  "merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the "
                  "software is furnished to do so subject to the following conditions"),
    Notice("mit", "the software is provided as is without warranty of any kind express or implied including but not limited "
                  "to the warranties of merchantability fitness for a particular purpose and noninfringement in no event "
                  "shall the authors or copyright holders be liable for any claim damages or other liability whether in an "
                  "action of contract tort or otherwise arising from out of or in connection with the software or the use "
                  "or other dealings in the software"),
    Notice("bsd", "redistributions of source code must retain the above copyright notice this list of conditions and the "
                  "following disclaimer redistributions in binary form must reproduce the above copyright notice this list "
                  "of conditions and the following disclaimer in the documentation and or other materials provided with the "
                  "distribution"),
    Notice("bsd", "this software is provided by the copyright holders and contributors as is and any express or implied "
                  "warranties including but not limited to the implied warranties of merchantability and fitness for a "
                  "particular purpose are disclaimed in no event shall the copyright holder or contributors be liable for "
                  "any direct indirect incidental special exemplary or consequential damages including but not limited to "
                  "procurement of substitute goods or services loss of use data or profits or business interruption however "
                  "caused and on any theory of liability whether in contract strict liability or tort including negligence "
                  "or otherwise arising in any way out of the use of this software even if advised of the possibility of "
                  "such damage"),
    Notice("apache", "subject to the terms and conditions of this license each contributor hereby grants to you a perpetual "
                     "worldwide non exclusive no charge royalty free irrevocable copyright license to reproduce prepare "
                     "derivative works of publicly display publicly perform sublicense and distribute the work and such "
                     "derivative works in source or object form"),
    Notice("gpl", "you may copy and distribute verbatim copies of the program s source code as you receive it in any medium "
                  "provided that you conspicuously and appropriately publish on each copy an appropriate copyright notice "
                  "and disclaimer of warranty keep intact all the notices that refer to this license and to the absence of "
                  "any warranty and give any other recipients of the program a copy of this license along with the program"),
    Notice("mpl", "each contributor hereby grants you a world wide royalty free non exclusive license under intellectual "
                  "property rights other than patent or trademark licensable by such contributor to use reproduce make "
                  "available modify display perform distribute and otherwise exploit its contributions either on an "
                  "unmodified basis with modifications or as part of a larger work"),
)

MIN_COVERAGE = 0.8
MAX_SHIFT = 2


def _notice_pairs(spark: SparkSession, notices: tuple[Notice, ...]) -> DataFrame:
    """One row per word pair of each notice; small, as notices are settings."""
    rows = []
    for number, notice in enumerate(notices):
        words = re.findall(PLAIN_WORD, notice.words.lower())
        if len(words) < 2:
            raise ValueError(f"a notice has at least 2 words: {notice.words}")
        rows += [(number, notice.label, notice.phrase, len(words) - 1, at, a, b)
                 for at, (a, b) in enumerate(zip(words, words[1:]))]
    schema = "notice int, label string, phrase boolean, n_pairs int, at int, first string, second string"
    return spark.createDataFrame(rows, schema).withColumn("pair", F.xxhash64("first", "second"))


def license_matches(docs: DataFrame, notices: tuple[Notice, ...] = NOTICES,
                    min_coverage: float = MIN_COVERAGE, max_shift: int = MAX_SHIFT) -> DataFrame:
    """Notices found in ``docs`` (``id``, ``text``).

    Returns ``id``, ``text_hash`` (the xxHash64 of the text), ``label``,
    ``phrase``, ``start`` (word position) and ``coverage`` of the notice."""
    words = docs.select("id", F.xxhash64("text").alias("text_hash"), words_of(F.col("text"), PLAIN_WORD).alias("w"))
    pairs = words.where(F.size("w") > 1).select(
        "id", "text_hash",
        F.posexplode(F.arrays_zip(F.col("w").alias("a"), F.slice("w", F.lit(2), F.size("w")).alias("b"))),
    ).select("id", "text_hash", "pos", "col.a", "col.b", F.xxhash64(F.lower("col.a"), F.lower("col.b")).alias("pair"))
    hits = pairs.join(F.broadcast(_notice_pairs(docs.sparkSession, notices)), "pair").where(
        (F.translate("a", UPPER, LOWER) == F.col("first")) & (F.translate("b", UPPER, LOWER) == F.col("second"))
    )
    # Common word pairs hit long notices in most texts.  Texts with fewer hits
    # than a match needs are left out before diagonals are compared.
    least = F.when(F.col("phrase"), 1.0).otherwise(min_coverage)
    notice = ["id", "text_hash", "notice", "label", "phrase", "n_pairs"]
    placed = hits.groupBy(*notice).agg(
        F.collect_set(F.struct((F.col("pos") - F.col("at")).alias("diagonal"), "at")).alias("hits")
    ).where(F.size("hits") / F.col("n_pairs") >= least).select(*notice, F.inline("hits"))
    by_notice = Window.partitionBy(*notice).orderBy("diagonal")
    shift = F.when(F.col("phrase"), 0).otherwise(max_shift)
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(by_notice) > shift, F.lit(True))
    # Merged hits never count a pair of the notice twice.
    merged = (
        placed.withColumn("apart", apart.cast("int"))
        .withColumn("run", F.sum("apart").over(by_notice))
        .groupBy(*notice, "run")
        .agg(F.min("diagonal").alias("start"), F.count_distinct("at").alias("covered"))
        .withColumn("coverage", F.col("covered") / F.col("n_pairs"))
    )
    return merged.where(F.col("coverage") >= least).select(
        "id", "text_hash", "label", "phrase", F.greatest("start", F.lit(0)).cast("long").alias("start"), "coverage"
    )


def license_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the places of the license phrases and all license labels."""
    docs = corpus_table(spark, tables_dir).select(F.col("doc_id").alias("id"), "text")
    exact = F.col("phrase")

    def labels(column) -> F.Column:
        return F.array_join(F.array_sort(F.collect_set(column)), ",")

    found = license_matches(docs).groupBy(F.col("id").alias("found_id"), F.col("text_hash").alias("found_hash")).agg(
        F.count_if(exact).alias("n_base"),
        F.min(F.when(exact, F.col("start"))).alias("first_word"),
        F.max(F.when(exact, F.col("start"))).alias("last_word"),
        labels(F.when(exact, F.col("label"))).alias("base_labels"),
        labels(F.col("label")).alias("labels"),
        F.max("coverage").alias("score"),
    )
    counted = docs.select("id", F.xxhash64("text").alias("text_hash"),
                          F.size(words_of(F.col("text"), PLAIN_WORD)).cast("long").alias("n_words"))
    same = F.col("id").eqNullSafe(F.col("found_id")) & (F.col("text_hash") == F.col("found_hash"))
    return counted.join(found, same, "left").select(
        F.col("id").alias("doc_id"), "n_words",
        F.coalesce("n_base", F.lit(0).cast("long")).alias("n_base"),
        "first_word", "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"),
        F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )
