"""Rearranging texts so that a model learns to fill in their middle.

A text is cut at two places into prefix, middle and suffix.  In a buffer of its
bytes a marker goes before each part, and two neighbouring blocks change places
by three reversals: each block on its own, then both together.  The same step
with the block sizes swapped takes it back, which restores the text exactly.

Cuts fall between tokens: runs of ASCII letters and single other characters.  The
places, and whether a text is rearranged at all, follow from a hash of the
document's id, so a rerun gives the same.  Null texts count as empty.  Empty
texts and those that contain a marker stay as they are.  Repeated rows give
repeated results, a null id one choice of its own, an empty table no rows.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smogline.llm.common import corpus_table

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
# Percent of texts that are rearranged, and of those, with the suffix first.
REARRANGED, SUFFIX_FIRST = 90, 20
# Bytes that are looked at together when cuts are searched.
SCAN_BYTES = 1 << 20

LETTER = np.zeros(256, dtype=bool)
LETTER[list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")] = True

RESULT = "output string, form string, n long, prefix_chars long, middle_chars long"


class Infilling(NamedTuple):
    output: str
    form: str
    n: int
    prefix_chars: int | None = None
    middle_chars: int | None = None


def reverse(buffer: bytearray, start: int, end: int) -> None:
    buffer[start:end] = buffer[start:end][::-1]


def exchange(buffer: bytearray, start: int, middle: int, end: int) -> None:
    """Let the blocks ``start:middle`` and ``middle:end`` change places."""
    reverse(buffer, start, middle)
    reverse(buffer, middle, end)
    reverse(buffer, start, end)


def token_starts(data: bytes) -> np.ndarray:
    """For each byte of UTF-8 text, whether a token starts there."""
    values = np.frombuffer(data, dtype=np.uint8)
    letters = LETTER[values]
    starts = (values & 0xC0) != 0x80
    starts[1:] &= ~(letters[1:] & letters[:-1])
    return starts


def cut_at(starts: np.ndarray, token: int) -> int:
    """Byte at which the given token starts; the end of the text if there are
    no more tokens."""
    for first in range(0, len(starts), SCAN_BYTES):
        part = starts[first:first + SCAN_BYTES]
        found = int(np.count_nonzero(part))
        if token < found:
            return first + int(np.flatnonzero(part)[token])
        token -= found
    return len(starts)


def n_chars(data: bytes | bytearray) -> int:
    return int(np.count_nonzero((np.frombuffer(data, dtype=np.uint8) & 0xC0) != 0x80))


def rearrange(text: str | None, first: int, second: int, choice: int, order: int) -> Infilling:
    """The text rearranged by four random whole numbers: two cuts, whether to
    rearrange it, and in which order."""
    text = text or ""
    data = text.encode()
    starts = token_starts(data)
    n = int(np.count_nonzero(starts))
    if not data or choice % 100 >= REARRANGED or any(mark in data for mark in (PREFIX, SUFFIX, MIDDLE)):
        return Infilling(text, "plain", n)
    a, b = (cut_at(starts, cut) for cut in sorted((first % (n + 1), second % (n + 1))))
    sizes = n_chars(data[:a]), n_chars(data[a:b])
    buffer = bytearray(data)
    for place, mark in ((b, SUFFIX), (a, MIDDLE), (0, PREFIX)):
        buffer[place:place] = mark
    # Now <P>prefix<M>middle<S>suffix.
    middle, suffix = a + len(PREFIX), b + len(PREFIX) + len(MIDDLE)
    form = "spm" if order % 100 < SUFFIX_FIRST else "psm"
    exchange(buffer, 0 if form == "spm" else middle, suffix, len(buffer))
    return Infilling(buffer.decode(), form, n, *sizes)


def restore(output: str, form: str) -> str:
    """The text that ``rearrange`` gave this output and form for."""
    if form == "plain":
        return output
    buffer = bytearray(output.encode())
    start = 0 if form == "spm" else buffer.index(SUFFIX)
    moved = buffer.index(PREFIX if form == "spm" else MIDDLE)
    exchange(buffer, start, moved, len(buffer))
    for mark in (SUFFIX, MIDDLE, PREFIX):
        place = buffer.index(mark)
        del buffer[place:place + len(mark)]
    return buffer.decode()


def random_numbers(id_col: Column, seed: int) -> list[Column]:
    """Four whole numbers below 2^32 that follow from an id and a seed."""
    digits = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(id_col.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digits, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def infilling(text: Column, id_col: Column, seed: int = 1) -> Column:
    """``output``, ``form`` (plain, psm or spm), the number of tokens ``n`` and
    the characters of prefix and middle, as one struct."""
    @F.pandas_udf(RESULT)
    def rearranged(texts: pd.Series, a: pd.Series, b: pd.Series, c: pd.Series, d: pd.Series) -> pd.DataFrame:
        rows = pd.DataFrame(map(rearrange, texts, a, b, c, d), columns=Infilling._fields)
        return rows.astype({"prefix_chars": "Int64", "middle_chars": "Int64"})

    return rearranged(text, *random_numbers(id_col, seed))


def restored(output: Column, form: Column) -> Column:
    """The original text of each rearranged one."""
    @F.pandas_udf("string")
    def texts(outputs: pd.Series, forms: pd.Series) -> pd.Series:
        return pd.Series(list(map(restore, outputs, forms)), dtype=object)

    return texts(output, form)


def infilling_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how its text was rearranged, with digests of the result and
    of the text restored from it."""
    docs = corpus_table(spark, tables_dir)
    rows = docs.select("doc_id", infilling(F.col("text"), F.col("doc_id")).alias("r")).select("doc_id", "r.*")
    return rows.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
