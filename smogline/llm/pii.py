"""Personal data in texts: patterns propose, checksums confirm, context scores.

Regular expressions propose spans of each kind.  Validators confirm them: Luhn
for card numbers, mod-97 for account numbers, ranges and digit counts for the
rest.  Words near a confirmed span raise its score.  Positions count code
points, ends are exclusive.

Null and empty texts hold no spans.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from smogline.llm.common import corpus_table, count_kind, spans_as_text

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = BASE_KINDS + ("iban",)

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A digit before the start would belong to the same first part, so a match
# never starts there; saying so keeps long digit runs linear.
ADDRESS = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
# Characters of an account number by its country code, as registered.
IBAN_LENGTHS = {entry[:2]: int(entry[2:]) for entry in (
    "AD24 AE23 AL28 AT20 AZ28 BA20 BE16 BG22 BH22 BI27 BR29 BY28 CH21 CR22 CY28 CZ24 DE22 DJ27 DK18 DO28 EE20 EG29 ES24 "
    "FI18 FK18 FO18 FR27 GB22 GE22 GI23 GL18 GR27 GT28 HN28 HR21 HU28 IE22 IL23 IQ23 IS26 IT27 JO30 KW30 KZ20 LB28 LC32 "
    "LI21 LT20 LU20 LV21 LY25 MC27 MD24 ME22 MK19 MN20 MR27 MT31 MU30 NI28 NL18 NO15 OM23 PK24 PL28 PS29 PT25 QA29 RO24 "
    "RS22 RU33 SA24 SC31 SD18 SE24 SI19 SK24 SM27 SO23 ST25 SV28 TL23 TN24 TR26 UA29 VA22 VG24 XK20 YE30"
).split()}

# Score without context, and words that raise it.
CONTEXT = {
    "email": (0.9, ("mail", "contact", "write")),
    "ip": (0.5, ("ip", "server", "host", "login", "address")),
    "card": (0.7, ("card", "visa", "mastercard", "amex", "credit", "payment")),
    "phone": (0.6, ("phone", "tel", "call", "mobile", "fax", "whatsapp")),
    "iban": (0.8, ("iban", "account", "bank", "transfer")),
}
CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.1

SPANS = T.ArrayType(T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("start", T.LongType()),
    T.StructField("end", T.LongType()),
    T.StructField("score", T.DoubleType()),
]))


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    score: float


def luhn(digits: str) -> bool:
    total = sum(int(d) for d in digits[-1::-2])
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def mod97(account: str) -> bool:
    moved = account[4:] + account[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def _digits(text: str) -> str:
    return "".join(c for c in text if c in "0123456789")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses, found from their ``@`` outwards: a run of letters without one
    is passed over once, however long."""
    after, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > after and text[start - 1] in LOCAL_PART:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            after = domain.end()
            yield start, after
        at = text.find("@", max(at + 1, after))


def _is_account(account: str) -> bool:
    """Whether length and checksum fit; an unlisted country may use any length."""
    return 15 <= len(account) <= 34 and IBAN_LENGTHS.get(account[:2], len(account)) == len(account) and mod97(account)


def _accounts(text: str) -> Iterator[tuple[int, int]]:
    """Account numbers.  A match may run on into the words after the number, so
    each space in it may be the end, the last one first."""
    m = IBAN.search(text)
    while m:
        start, end = m.span()
        while end > start and not _is_account(text[start:end].replace(" ", "")):
            end = text.rfind(" ", start, end)
        if end > start:
            yield start, end
        m = IBAN.search(text, max(end, start + 1))


def _confirmed(text: str) -> Iterator[tuple[str, int, int]]:
    for start, end in _emails(text):
        yield "email", start, end
    for m in ADDRESS.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            yield "ip", *m.span()
    for m in CARD.finditer(text):
        digits = _digits(m[0]) if m.end() - m.start() < 40 else ""
        if 13 <= len(digits) <= 19 and luhn(digits):
            yield "card", *m.span()
    for m in PHONE.finditer(text):
        if 9 <= len(_digits(m[0])) <= 15:
            yield "phone", *m.span()
    for start, end in _accounts(text):
        yield "iban", start, end


def find_spans(text: str | None) -> list[Span]:
    """Confirmed spans in order of ``KINDS``, then position."""
    text, found = text or "", []
    for kind, start, end in _confirmed(text):
        score, words = CONTEXT[kind]
        near = text[max(0, start - CONTEXT_CHARS):start] + " " + text[end:end + CONTEXT_CHARS]
        hints = set(re.findall(r"[a-z]+", near.lower())) & set(words)
        found.append(Span(kind, start, end, round(min(1.0, score + CONTEXT_BONUS * len(hints)), 3)))
    return found


@F.pandas_udf(SPANS)
def personal_spans(texts: pd.Series) -> pd.Series:
    """Spans of personal data of each text: kind, start, end, score."""
    return pd.Series([[s._asdict() for s in find_spans(t)] for t in texts], dtype=object)


def redact(text: str | None) -> str | None:
    """The text with each span replaced by its kind, as in ``[EMAIL]``;
    overlapping spans are replaced together under the first one's kind."""
    spans = sorted(find_spans(text), key=lambda s: (s.start, -s.end))
    if not spans:
        return text
    parts, done = [], 0
    for span in spans:
        if span.start >= done:
            parts += [text[done:span.start], f"[{span.kind.upper()}]"]
        done = max(done, span.end)
    return "".join([*parts, text[done:]])


@F.pandas_udf(T.StringType())
def redacted(texts: pd.Series) -> pd.Series:
    """Each text without its personal data; null stays null."""
    return pd.Series([redact(t) for t in texts], dtype=object)


def personal_data_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the number of spans of each base kind, a digest of their
    positions and all spans."""
    docs = corpus_table(spark, tables_dir).select("doc_id", personal_spans("text").alias("found"))
    return docs.select(
        "doc_id",
        *[count_kind(F.col("found"), kind).alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(spans_as_text(F.filter("found", lambda s: s["kind"].isin(*BASE_KINDS))), 256).alias("base_sha256"),
        spans_as_text(F.col("found")).alias("spans"),
        F.array_max(F.transform("found", lambda s: s["score"])).alias("top_score"),
    )
