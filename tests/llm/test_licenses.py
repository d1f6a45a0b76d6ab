import re

from smogline.llm import licenses
from tests.llm.rows import ODD_TEXTS, documents, keyed, prose

PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
GRANT = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"
TEXTS = ODD_TEXTS + [
    "The MIT License. Apache-License; CC BY CC BY 4.0",
    "gnu general public license gnu general license public",
    "MIT\nLicense mit licenses",
    "Kit license ccé by mit license",
    prose(2, 200) + " Licensed under the GNU General Public License, version 3. " + prose(3, 50),
    " ".join(["apache license"] * 500),
]


def expected(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    places = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words))
              if words[i:i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({p[1] for p in places}))


def test_report_matches_direct_search(spark, scratch):
    documents(spark, TEXTS).write.parquet(f"{scratch}/documents.parquet")
    rows = licenses.license_report(spark, scratch).collect()
    assert sorted(tuple(r)[:6] for r in rows) == sorted((i, *expected(t)) for i, t in enumerate(TEXTS))


def test_notice_with_changed_words_is_found(spark):
    longer = GRANT.replace("any person", "any other person").replace("hereby ", "")
    docs = documents(spark, [prose(4, 30) + " " + GRANT, longer, "a copy of this software to any person", prose(5, 80)])
    found = {r["id"]: r for r in licenses.license_matches(keyed(docs)).collect()}
    assert set(found) == {0, 1}
    assert found[0]["coverage"] == 1.0 and found[0]["start"] == 30
    assert found[1]["label"] == "mit" and 0.7 < found[1]["coverage"] < 1


def test_warranty_without_the_opening_sentence_is_found(spark):
    mit = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO
    THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS
    OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
    OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
    half = " ".join(mit.split()[:40])
    found = licenses.license_matches(keyed(documents(spark, [prose(4, 30) + " " + mit, half]))).collect()
    assert [(r["id"], r["label"], r["coverage"]) for r in found] == [(0, "mit", 1.0)]


def test_notice_of_any_length(spark):
    text = " ".join(f"w{i} of the" for i in range(700))
    changed = text.replace("w500 ", "").replace("w90 of", "w90 out of")
    notices = (licenses.Notice("long", text),)
    docs = keyed(documents(spark, [prose(5, 20) + " " + text, changed, text[:len(text) // 2], "of the " * 900]))
    found = {r["id"]: r["coverage"] for r in licenses.license_matches(docs, notices).collect()}
    assert set(found) == {0, 1} and found[0] == 1.0 and 0.99 < found[1] < 1


def test_repeated_ids_keep_their_own_result(spark, scratch):
    rows = [(1, "mit license"), (1, "plain"), (None, "apache license"), (None, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    got = licenses.license_report(spark, scratch).select("doc_id", "n_words", "base_labels").collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, [(1, 2, "mit"), (1, 1, ""), (None, 2, "apache"), (None, 0, "")]))
