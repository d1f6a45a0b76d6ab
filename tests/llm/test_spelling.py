import random
from collections import Counter

import pytest

from smogline.llm import spelling
from tests.llm.rows import ODD_TEXTS, documents


def near(a: str, b: str) -> bool:
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def by_hand(counts: dict[str, int]) -> dict[str, tuple]:
    forms, rows = {}, {}
    for word, n in counts.items():
        others = sorted((-counts[o], o) for o in counts if near(word, o))
        if others and -others[0][0] >= 5 * n:
            forms[word] = others[0][1]
        rows[word] = n, len(others)
    result = {}
    for word, (n, n_near) in rows.items():
        root = word
        while root in forms:
            root = forms[root]
        form = forms.get(word)
        result[word] = (form, root, n, n_near, counts[form] if form else None)
    return result


def made_up_words() -> Counter:
    """Words of few letters, so that many are near each other, and long ones."""
    rng = random.Random(3)
    counts = Counter({"".join(rng.choices("abé", k=rng.randint(5, 8))): 4 + int(rng.paretovariate(0.4)) % 2000 for _ in range(250)})
    long = "schreibung" * 500
    return counts + Counter({long: 500, long[:-1]: 20, long[1:]: 5, "straße": 30, "strasse": 30, "straßen": 150})


@pytest.mark.parametrize("block_words", [spelling.BLOCK_WORDS, 20])
def test_equals_comparing_all_words(spark, monkeypatch, block_words):
    monkeypatch.setattr(spelling.near_words, "__defaults__", (block_words,))
    monkeypatch.setattr(spelling, "ROWS", 7)
    counts = made_up_words()
    words = spark.createDataFrame([(w, n) for w, n in counts.items()], "word string, n int").selectExpr(
        "word", "explode(sequence(1, n)) AS id")
    rows = spelling.spelling_variants(words).collect()
    assert {r["word"]: tuple(r)[1:] for r in rows} == by_hand({w: n for w, n in counts.items() if len(w) >= 6 and n >= 5})
    assert len(rows) == len({r["word"] for r in rows})


def test_words_of_documents(spark, scratch):
    texts = [*ODD_TEXTS, *["The Colour, the COLOUR's été-Ärger"] * 30, *["colou1r colors color×"] * 6]
    documents(spark, texts).write.parquet(f"{scratch}/documents.parquet")
    rows = {r["word"]: (r["n"], r["form"]) for r in spelling.spelling_report(spark, scratch).collect()}
    assert rows == {"colour": (60, None), "colors": (6, None), "color×": (6, None)}
    assert spelling.spelling_variants(spark.createDataFrame([], "word string")).count() == 0
