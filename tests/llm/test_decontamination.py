from itertools import combinations

from smogline.llm import decontamination
from tests.llm.rows import ODD_TEXTS, documents, keyed, prose

ITEMS = [prose(100, 40), prose(101, 9), prose(102, 14), "short but whole passage", None, ""]


def test_masks_hit_every_window_with_the_allowed_changes():
    for changed in combinations(range(decontamination.WINDOW), decontamination.MAX_CHANGED):
        assert any(
            not any(start + k in changed for k in mask)
            for mask in decontamination.MASKS for start in range(decontamination.WINDOW - mask[-1])
        )


def test_passages_are_found_with_replaced_words(spark):
    words = ITEMS[0].split()
    words[10] = words[20] = "replaced"
    texts = ODD_TEXTS + [
        prose(1, 50) + " " + ITEMS[0] + " " + prose(2, 50), " ".join(words).upper(), ITEMS[1], "x " + ITEMS[2],
        " ".join(ITEMS[0].split()[5:25]), " ".join(ITEMS[0].split()[:6]), prose(3, 500), "short but whole passage",
    ]
    benchmark = spark.createDataFrame(list(enumerate(ITEMS)), "item_id long, text string")
    found = decontamination.overlaps(keyed(documents(spark, texts)), benchmark)
    first = len(ODD_TEXTS)
    pairs = {(r["id"] - first, r["item_id"]): (r["start"], r["same_words"]) for r in found.collect()}
    assert pairs == {(0, 0): (50, 40), (1, 0): (0, 38), (2, 1): (0, 9), (3, 2): (1, 14), (4, 0): (-5, 20), (7, 3): (0, 4)}

    docs = documents(spark, texts)
    kept = decontamination.without_overlaps(docs, found)
    assert kept.columns == docs.columns
    assert kept.count() == len(texts) - 6


def test_short_passages_and_scripts_without_spaces(spark):
    eight = "a b c d e f g h".split()
    changed = [" ".join("x" if i in pair else w for i, w in enumerate(eight)) for pair in combinations(range(8), 2)]
    chinese = "水在標準大氣壓下的沸點是多少度"
    items = [" ".join(eight), "Who was it?", chinese, "solo", "k l m n o"]
    texts = changed + ["so who was it then", "who it was", f"問題:{chinese}。答案", chinese[:6], "so solo", "k l m x o", "j k l m n o p"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = decontamination.overlaps(keyed(documents(spark, texts)), benchmark)
    n = len(changed)
    assert {(r["id"], r["item_id"]) for r in found.collect()} == {
        *((i, 0) for i in range(n)), (n, 1), (n + 2, 2), (n + 4, 3), (n + 6, 4)}


def test_empty_tables(spark):
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.overlaps(keyed(documents(spark, [prose(1, 50)])), benchmark).count() == 0
    full = spark.createDataFrame([(1, ITEMS[0])], "item_id long, text string")
    assert decontamination.overlaps(keyed(documents(spark, [])), full).count() == 0
