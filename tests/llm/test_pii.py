import re

from hypothesis import given, settings
from hypothesis import strategies as st

from smogline.llm import pii
from tests.llm.rows import ODD_TEXTS, documents

# Made-up addresses and numbers; the card and account numbers are the usual
# published test numbers.
TEXTS = ODD_TEXTS + [
    "mail a.b+c@mail.example.com, x@y, @z.com, a@b.co.@c.de \U0001F600 q@w.er",
    "server 10.0.0.255 or 10.0.0.256 or 1.2.3.4.5.6.7.8 or 001.002.003.004",
    "card 4111 1111 1111 1111 not 4111 1111 1111 1112",
    "call +49 (30) 1234-5678 or +1 2",
    "iban DE89 3704 0044 0532 0130 00 and DE89 3704 0044 0532 0130 01",
    "9" * 20_000 + ".1.1.1",
]


def digits(text):
    return re.sub(r"[^0-9]", "", text)


def luhn(number):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(number))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def expected(text):
    """The base kinds with their patterns used as they are."""
    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(len(p) < 4000 and int(p) <= 255 for p in m.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    ]
    return [(k, m.start(), m.end()) for k, p, valid in rules for m in re.finditer(p, text or "") if valid(m[0])]


def found(text):
    return [tuple(s)[:3] for s in pii.find_spans(text) if s.kind in pii.BASE_KINDS]


def test_spans_match_plain_patterns():
    for text in TEXTS:
        assert found(text) == expected(text)


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet="ab.@-+%_ ()0123459é", max_size=60))
def test_spans_match_plain_patterns_on_any_text(text):
    assert found(text) == expected(text)


def test_account_number_needs_its_checksum():
    assert [s.kind for s in pii.find_spans(TEXTS[-2])].count("iban") == 1


def test_account_number_ends_before_the_words_after_it():
    # Published sample numbers, not real accounts.
    numbers = ["ES91 2100 0418 4502 0005 1332", "BE68 5390 0754 7034", "AT61 1904 3002 3457 3201", "NO93 8601 1117 947"]
    for number in numbers:
        for after in (" BIC: X", " BANK 12", " SWIFT CODE", " 7", " ", ""):
            text = f"IBAN {number}{after}"
            assert [text[s.start:s.end] for s in pii.find_spans(text) if s.kind == "iban"] == [number]
    row = "AB12 3456 7890 " + " ".join(numbers)
    assert [row[s.start:s.end] for s in pii.find_spans(row) if s.kind == "iban"] == numbers
    assert pii.redact(f"{numbers[0]} BIC") == "[IBAN] BIC"


def test_context_raises_the_score():
    plain, hinted = (pii.find_spans(t)[0].score for t in ("x +49 30 12345678", "phone +49 30 12345678"))
    assert hinted > plain


def test_redaction():
    assert pii.redact("write to a@b.com or +49 30 12345678!") == "write to [EMAIL] or [PHONE]!"
    assert pii.redact(None) is None and pii.redact("") == ""


def test_report(spark, scratch):
    documents(spark, TEXTS).write.parquet(f"{scratch}/documents.parquet")
    rows = pii.personal_data_report(spark, scratch).collect()
    for r in rows:
        spans = expected(TEXTS[r["doc_id"]])
        assert [r[f"n_{k}"] for k in pii.BASE_KINDS] == [sum(s[0] == k for s in spans) for k in pii.BASE_KINDS]
    assert len(rows) == len(TEXTS)
