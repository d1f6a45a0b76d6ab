import random

import xxhash

from smogline.llm import near_duplicates
from tests.llm.rows import ODD_TEXTS, documents, keyed, prose


def fingerprint(text):
    """The fingerprint written down bit by bit."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 4]), 42) for i in range(max(1, len(words) - 3))]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def groups(prints, most=4):
    """Smallest position reachable over links of at most ``most`` bits."""
    reached = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= most and reached[j] < reached[i]:
                    reached[i], changed = reached[j], True
    return reached


def test_report_matches_comparison_of_all_pairs(spark, scratch):
    long = prose(10, 900).split(" ")
    near = [" ".join(long[:k] + ["changed"] + long[k + 1:]) for k in (5, 300, 700)]
    texts = ODD_TEXTS + [" ".join(long), *near, " ".join(long).upper(), "three words only", "THREE  words\nonly", prose(11, 60)]
    documents(spark, texts).write.parquet(f"{scratch}/documents.parquet")
    rows = sorted(near_duplicates.near_duplicate_report(spark, scratch).collect())
    prints = [fingerprint(t) for t in texts]
    assert [tuple(r) for r in rows] == [(i, f"{p:016x}", g) for i, (p, g) in enumerate(zip(prints, groups(prints)))]


def test_groups_connect_all_near_fingerprints(spark):
    chance = random.Random(3)
    centres = [chance.getrandbits(64) for _ in range(12)]
    prints = [c ^ sum(1 << b for b in chance.sample(range(64), chance.randint(0, 5))) for c in centres for _ in range(12)]
    # A chain whose ends are far apart, and the two extreme values.
    prints += [(1 << 4 * k) - 1 for k in range(16)] + [2**64 - 1]
    prints = sorted(set(prints))
    signed = [(near_duplicates._signed(p),) for p in prints]
    groups_found = near_duplicates.linked_groups(spark.createDataFrame(signed, "fingerprint long"))
    found = {r["fingerprint"]: r["group"] for r in groups_found.collect()}
    group = groups(prints)
    for i in range(len(prints)):
        for j in range(i):
            same = found.get(signed[i][0], signed[i][0]) == found.get(signed[j][0], signed[j][0])
            assert same == (group[i] == group[j])


def test_null_ids_and_empty_table(spark):
    assert near_duplicates.near_duplicate_groups(keyed(documents(spark, []))).collect() == []
    docs = spark.createDataFrame([(None, "a b c d e"), (7, "a b c d e"), (None, "else")], "id long, text string")
    rows = near_duplicates.near_duplicate_groups(docs).collect()
    assert sorted((r["id"] or 0, r["component_id"] or 0) for r in rows) == [(0, 0), (0, 7), (7, 7)]
