import hashlib
import re

from hypothesis import given, strategies as st

from smogline.llm import infilling
from tests.llm.rows import ODD_TEXTS, documents, prose

TOKENS = re.compile(r"[A-Za-z]+|[^A-Za-z]")


def by_hand(doc_id: int, text: str | None):
    """The result built by joining the parts of the text."""
    text = text or ""
    digits = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digits[8 * i:8 * i + 8], 16) for i in range(4))
    tokens = TOKENS.findall(text)
    n = len(tokens)
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle, suffix = ("".join(part) for part in (tokens[:a], tokens[a:b], tokens[b:]))
    if h4 % 100 < 20:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_report_equals_joined_parts(spark, scratch):
    texts = [*ODD_TEXTS, "a <S> in the text", "<P", "<M>", "a1b22 c\r\n", *[prose(i, 5 + i) + " é" * (i % 3) for i in range(150)]]
    documents(spark, texts).write.parquet(f"{scratch}/documents.parquet")
    rows = {r["doc_id"]: r for r in infilling.infilling_report(spark, scratch).collect()}
    assert len(rows) == len(texts)
    for doc_id, text in enumerate(texts):
        n, form, prefix, middle, output = by_hand(doc_id, text)
        assert tuple(rows[doc_id]) == (
            doc_id, n, form, prefix, middle, hashlib.sha256(output.encode()).hexdigest(),
            hashlib.sha256((text or "").encode()).hexdigest(),
        )
    assert {r["form"] for r in rows.values()} == {"plain", "psm", "spm"}


@given(st.text(alphabet="ab <PSM>é\U0001F600\n"), st.integers(0, 50), st.integers(0, 50), st.integers(0, 99))
def test_restores_exactly(text, first, second, order):
    result = infilling.rearrange(text, first, second, 0, order)
    assert infilling.restore(result.output, result.form) == text


def test_cuts_beyond_the_first_scan(monkeypatch):
    monkeypatch.setattr(infilling, "SCAN_BYTES", 7)
    text = "one, two é three" * 5
    starts = infilling.token_starts(text.encode())
    tokens = TOKENS.findall(text)
    assert [infilling.cut_at(starts, i) for i in range(len(tokens) + 1)] == [
        len("".join(tokens[:i]).encode()) for i in range(len(tokens) + 1)]


def test_no_rows_and_other_columns(spark):
    docs = documents(spark, ["some text", None]).selectExpr("*", "1 AS output", "2 AS form", "3 AS n")
    rows = docs.select("*", infilling.infilling(docs["text"], docs["doc_id"]).alias("r"))
    assert rows.count() == 2 and rows.limit(0).select("r.*").collect() == []
    missing = docs.selectExpr("CAST(NULL AS long) AS id", "text")
    assert missing.select(infilling.infilling(missing["text"], missing["id"]).alias("r")).where("r.form IS NULL").count() == 0
