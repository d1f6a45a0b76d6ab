"""Packing tokenized documents into sequences of one length, with every source
in its share.

Each source has a queue of documents.  By deficit round-robin, a source earns
tokens with every sequence, in proportion to its target share, and is served a
piece of its queue when it has earned that much; what it has earned beyond that
is carried to the next sequences.  The pieces in the order in which they fall due
make one stream, which is cut into sequences, so only the last one has room left.

When a piece falls due follows from its place in its queue alone, so no
partition waits for another.  Places are running totals over blocks of a queue,
and the stream is put together from running totals over its rounds.

Documents may be cut anywhere; each token is in exactly one piece.  The order in a
queue derives from a hash of id and text, so a rerun gives the same.  A null text
has only the end token; repeated rows are packed as often as they occur; null
sources share a queue; an empty table gives no pieces.
"""

from __future__ import annotations

import base64
import os
import sys
from array import array
from functools import lru_cache

import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from smogline.llm.common import corpus_table, stored
from smogline.operators.running import with_totals_before

SEQUENCE_TOKENS = 2048
END_ID = 1
# A source with a small share is served at least this much at a time, in fewer
# sequences, so that its documents are not cut into crumbs.
MIN_PIECE = 128
ID_BYTES = 4
# Queues are ordered by a hash of 64 bits and summed in blocks of this width.
BLOCK = 1 << 50

# How texts are split before byte pairs are merged: words, English contractions,
# numbers, other characters, white space.  The most frequent case comes first.
SPLIT = r""" ?\p{L}+|'(?:[sdmt]|ll|ve|re)| ?(?:\p{N}+|[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"""


@lru_cache(maxsize=1)
def encoding(ranks_path: str) -> tiktoken.Encoding:
    """The tokenizer of a file of byte pairs: per line, a token in Base64 and its
    rank, which is its id."""
    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte pairs", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def token_ids(text: str | None, known: tiktoken.Encoding, end_id: int = END_ID) -> bytes:
    """Ids of a text and the end token, as little-endian 32-bit numbers.  Names of
    special tokens inside a text are ordinary text."""
    ids = array("I", known.encode_ordinary(text or ""))
    ids.append(end_id)
    if sys.byteorder == "big":
        ids.byteswap()
    return ids.tobytes()


def tokenized(docs: DataFrame, ranks_path: str, end_id: int = END_ID) -> DataFrame:
    """``docs`` (``id``, ``source``, ``text``) with ``ids`` in place of the text
    and ``row``, a number of each row."""
    @F.pandas_udf("binary")
    def ids(texts: pd.Series) -> pd.Series:
        known = encoding(ranks_path)
        return pd.Series([token_ids(t, known, end_id) for t in texts], dtype=object)

    return stored(docs.select(
        F.monotonically_increasing_id().alias("row"), "id", "source", F.xxhash64("id", "text").alias("place"), ids("text").alias("ids")
    ).withColumn("tokens", (F.octet_length("ids") / ID_BYTES).cast("long")), "token-ids", compression="zstd")


def turns(sizes: DataFrame, weights: dict[str, float] | None, length: int) -> DataFrame:
    """The pieces in which queues are served: ``row``, ``start`` in the document,
    ``size``, ``due`` (in sequences) and ``turn``, its whole part."""
    queue = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    queued = with_totals_before(sizes.withColumn("queue", queue), "queue", "place", ["tokens"], BLOCK)
    totals = queued.groupBy("queue").agg(F.sum("tokens").alias("queue_tokens"))
    all_tokens = sizes.agg(F.sum("tokens")).first()[0] or 1
    share = F.col("queue_tokens") / F.lit(all_tokens)
    if weights:
        known = F.create_map(*[F.lit(x) for source, weight in weights.items() for x in (f"={source}", float(weight))])
        share = F.coalesce(F.try_element_at(known, F.col("queue")), share)
    earned = share * length
    served = totals.select("queue", earned.alias("earned"), F.greatest(F.lit(float(MIN_PIECE)), earned).alias("served"))
    first, last = F.col("tokens_before"), F.col("tokens_before") + F.col("tokens")
    # Turn k serves the tokens from floor(k * served) on; the range of turns is
    # one wider than needed, so that no rounding leaves one out.
    pieces = queued.join(served, "queue").select(
        "row", "queue", "earned", "served", first.alias("first"), last.alias("last"),
        F.explode(F.sequence(F.floor(first / F.col("served")) - 1, F.ceil(last / F.col("served")) + 1)).alias("k"),
    )
    begin = F.greatest("first", F.floor(F.col("k") * F.col("served")))
    end = F.least("last", F.floor((F.col("k") + 1) * F.col("served")))
    pieces = pieces.where(begin < end)
    # Queues start with part of a piece earned, so that they do not all come at once.
    head_start = F.pmod(F.xxhash64("queue"), F.lit(1000)) / 1000
    due = (F.col("k") + head_start) * F.col("served") / F.col("earned")
    return pieces.select(
        "row", "queue", "k", (begin - F.col("first")).alias("start"), (end - begin).alias("size"), due.alias("due"),
        F.floor(due).alias("turn"),
    )


def pack(docs: DataFrame, ranks_path: str, length: int = SEQUENCE_TOKENS, weights: dict[str, float] | None = None,
         end_id: int = END_ID) -> DataFrame:
    """The pieces of ``docs`` (``id``, ``source``, ``text``) in their sequences.

    Returns ``id``, ``source``, ``start`` (in the document), ``ids`` (the piece
    as little-endian 32-bit numbers), ``doc_tokens``, ``sequence_id`` and
    ``offset`` (in the sequence).  ``weights`` gives target shares by source;
    sources that it lacks, or all without it, have their share of all tokens,
    which lasts until the end."""
    tokens = tokenized(docs, ranks_path, end_id)
    pieces = stored(turns(tokens.select("row", "source", "place", "tokens"), weights, length), "pack-turns")
    rounds = pieces.groupBy("turn").agg(F.sum("size").alias("size")).withColumn("stream", F.lit(0))
    before = with_totals_before(rounds, "stream", "turn", ["size"]).select("turn", "size_before")
    earlier = Window.partitionBy("turn").orderBy("due", "queue", "k", "row").rowsBetween(Window.unboundedPreceding, -1)
    at = F.col("size_before") + F.coalesce(F.sum("size").over(earlier), F.lit(0))
    placed = pieces.join(before, "turn").select("row", "start", "size", at.alias("at"))
    sequence = F.explode(F.sequence(F.expr(f"at div {length}"), F.expr(f"(at + size - 1) div {length}"))).alias("sequence_id")
    begin = F.greatest("at", F.col("sequence_id") * length)
    end = F.least(F.col("at") + F.col("size"), (F.col("sequence_id") + 1) * length)
    cut = placed.select("row", "start", "size", "at", sequence).select("row", F.struct(
        (F.col("start") + begin - F.col("at")).alias("start"), (end - begin).alias("length"), "sequence_id",
        (begin - F.col("sequence_id") * length).alias("offset"),
    ).alias("piece"))
    found = cut.groupBy("row").agg(F.collect_list("piece").alias("pieces"))
    # Ids are cut before rows multiply, so that a long document is not copied.
    parts = F.transform("pieces", lambda p: F.struct(
        p["start"].alias("start"),
        F.substring("ids", (p["start"] * ID_BYTES + 1).cast("int"), (p["length"] * ID_BYTES).cast("int")).alias("ids"),
        p["sequence_id"].alias("sequence_id"), p["offset"].alias("offset"),
    ))
    # Hashing the pieces spares sorting the documents' ids.
    return tokens.join(found.hint("shuffle_hash"), "row").select("id", "source", F.col("tokens").alias("doc_tokens"), F.explode(parts).alias("p")).select(
        "id", "source", "p.start", "p.ids", "doc_tokens", "p.sequence_id", "p.offset")


def packing_report(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every piece of every document with its place in the packed sequences.
    ``tokenizer_dir`` holds ``byte_bpe_50k.tiktoken``; by default the folder that the
    environment variable ``TOKENIZER_DIR`` names."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = corpus_table(spark, tables_dir).select(F.col("doc_id").alias("id"), "source", "text")
    return pack(docs, f"{folder.rstrip('/')}/byte_bpe_50k.tiktoken").select(
        F.col("id").alias("doc_id"), "start", (F.octet_length("ids") / ID_BYTES).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset",
    )
