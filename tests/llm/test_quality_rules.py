import re
from collections import Counter

from smogline.llm import quality_rules
from tests.llm.rows import ODD_TEXTS, documents, keyed, prose

JUNK = " ".join(f"{w}###" for w in prose(6, 80).split())
TEXTS = ODD_TEXTS + [
    "a b c a b c a b c",
    "one\none\n\n\ntwo\none ",
    "x x x x",
    "a b c d a b c e b c d f",
    prose(7, 400), JUNK, "ba " * 3000, (prose(8, 12) + "\n") * 30,
]


def expected(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated), failed)


def test_report_matches_direct_count(spark, scratch):
    documents(spark, TEXTS).write.parquet(f"{scratch}/documents.parquet")
    rows = quality_rules.quality_rule_report(spark, scratch).collect()
    assert {r["doc_id"]: tuple(r)[1:7] for r in rows} == {i: expected(t) for i, t in enumerate(TEXTS)}
    assert {i for i, t in enumerate(TEXTS) if t == prose(7, 400)} == {r["doc_id"] for r in rows if r["kept"]}


def test_ablations_follow_from_the_bits(spark):
    ledger = quality_rules.rule_ledger(keyed(documents(spark, TEXTS)))
    rows = [r["failed_bits"] for r in ledger.collect()]
    names = list(quality_rules.rules())
    for r in quality_rules.ablations(ledger, "v1").collect():
        bit = 1 << names.index(r["rule"])
        assert r["failed"] == sum(bool(b & bit) for b in rows)
        assert r["regained"] == sum(b & quality_rules.mask_of("v1") == bit for b in rows)


def test_policies_name_known_rules():
    for policy, names in quality_rules.POLICIES.items():
        assert set(names) <= set(quality_rules.rules()), policy
