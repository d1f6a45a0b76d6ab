import os
import zlib
from collections import defaultdict

import numpy as np
import pytest

from smogline.llm import packing
from tests.llm.rows import ODD_TEXTS, documents, prose

ODD_SPACES = ["a  b   c\n\n  d \t e", " lead", "trail ", "it's 12,5 <|endoftext|> x", "  non  breaking", "é ü　ß 漢字 かな"]


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no folder")
    found = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    found.encode_special_tokens = True
    return found


def ids_of(tokenizer, text):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def test_ids_are_those_of_the_tokenizer_file(tokenizer):
    known = packing.encoding(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken")
    for text in [*ODD_TEXTS, *ODD_SPACES, prose(1, 300)]:
        assert np.frombuffer(packing.token_ids(text, known), dtype="<u4").tolist() == ids_of(tokenizer, text)


def test_every_token_is_packed_once(spark, scratch, tokenizer):
    texts = [*ODD_TEXTS, *ODD_SPACES, prose(3, 9000), *[prose(i, 20 + i % 300) for i in range(400)]]
    sources = [["web", "web", "web", "books", None, "rare"][i % 6] if i % 50 else f"host {i}" for i in range(len(texts))]
    documents(spark, texts, sources).write.parquet(f"{scratch}/documents.parquet")
    rows = packing.packing_report(spark, scratch).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for doc_id, text in enumerate(texts):
        ids, at = ids_of(tokenizer, text), 0
        for r in sorted(pieces[doc_id], key=lambda r: r["start"]):
            assert r["start"] == at and r["doc_tokens"] == len(ids) and r["length"] > 0
            part = np.array(ids[at:at + r["length"]], dtype="<u4").tobytes()
            assert r["ids_crc32"] == zlib.crc32(part)
            at += r["length"]
        assert at == len(ids)
    assert sorted(sequences) == list(range(len(sequences)))
    for number, parts in sequences.items():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at == 2048 or number == len(sequences) - 1
    assert sorted(rows) == sorted(packing.packing_report(spark, scratch).collect())


def test_sequences_hold_the_target_shares(spark, tokenizer):
    texts = [prose(i, 50 + i % 200) for i in range(900)]
    docs = documents(spark, texts, [["a", "a", "b"][i % 3] for i in range(900)]).selectExpr("doc_id AS id", "source", "text")
    path = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken"

    def shares(weights, upto):
        rows = packing.pack(docs, path, 1024, weights).selectExpr("source", "sequence_id", "octet_length(ids) / 4 AS n").collect()
        last = max(r["sequence_id"] for r in rows)
        found = defaultdict(int)
        for r in rows:
            found[r["sequence_id"]] += r["n"] * (r["source"] == "a")
        return [found[s] / 1024 for s in range(int(last * upto))], sum(r["n"] for r in rows if r["source"] == "a") / sum(r["n"] for r in rows)

    own, a_share = shares(None, 0.99)
    assert max(abs(s - a_share) for s in own) < 0.01
    # With equal weights "a" lasts longer than "b", so only the first half is even.
    even, _ = shares({"a": 0.5, "b": 0.5}, 0.5)
    assert max(abs(s - 0.5) for s in even) < 0.01


def test_repeated_rows_and_no_rows(spark, tokenizer):
    path = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken"
    rows = spark.createDataFrame([(1, None, "same text", 7)] * 3, "id long, source string, text string, row int")
    packed = packing.pack(rows, path).collect()
    assert len(packed) == 3 and {r["doc_tokens"] for r in packed} == {3}
    assert packing.pack(rows.limit(0), path).count() == 0
