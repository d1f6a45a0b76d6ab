import pytest

from smogline.llm import mixing
from tests.llm.rows import documents, prose


def shared_out(sizes, weights, limit=3):
    """Targets by shares: what those at their limit leave is shared among the others."""
    at_limit = set()
    while True:
        left = sum(sizes) - sum(limit * sizes[i] for i in at_limit)
        shares = sum(w for i, w in enumerate(weights) if i not in at_limit)
        aims = [limit * size if i in at_limit else left * w / shares for i, (size, w) in enumerate(zip(sizes, weights))]
        above = {i for i, aim in enumerate(aims) if aim > limit * sizes[i]}
        if not above:
            return aims
        at_limit |= above


def targets_of(spark, sizes, weights=(1, 2, 3)):
    rows = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    return {r["source"]: r["target"] for r in mixing.targets(rows, weights).collect()}


def test_targets_stop_at_the_limit(spark):
    assert targets_of(spark, {"a": 100, "c": 100, "b": 100}) == {"a": 50.0, "b": 100.0, "c": 150.0}
    # The third source can give 30 at most; the rest is shared 1 to 2.
    assert targets_of(spark, {"a": 500, "b": 490, None: 10}) == pytest.approx({"a": 970 / 3, "b": 970 * 2 / 3, None: 30})
    assert targets_of(spark, {"a": 0, "b": 0}) == {"a": 0.0, "b": 0.0}
    assert targets_of(spark, {}) == {}


def test_targets_of_many_sources(spark):
    sizes = {f"{'é' if i % 3 else 'z'}{i}.example": i * i * i % 100_003 for i in range(3000)} | {None: 5, "\U0001F600": 7}
    order = sorted((s for s in sizes if s is not None)) + [None]
    aims = shared_out([sizes[s] for s in order], [[1, 2, 3][i % 3] for i in range(len(order))])
    assert targets_of(spark, sizes) == pytest.approx(dict(zip(order, aims)))


def test_mix_meets_targets_and_repeats(spark, scratch):
    texts = [prose(i, 20 + i * 7 % 90) for i in range(600)] + [prose(9, 3000), None, ""]
    sources = [["b", "a", None, "é"][i % 4] for i in range(600)] + ["a", "a", "only empty"]
    documents(spark, texts, sources).write.parquet(f"{scratch}/documents.parquet")
    rows = mixing.mix_report(spark, scratch).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(len(texts)))
    assert sorted(rows) == sorted(mixing.mix_report(spark, scratch).collect())

    sizes = {s: sum(len((t or "").split()) for t, own in zip(texts, sources) if own == s) for s in set(sources)}
    order = ["a", "b", "only empty", "é", None]
    aims = dict(zip(order, shared_out([sizes[s] for s in order], [1, 2, 3, 1, 2])))
    for source in order:
        own = [r for r in rows if sources[r["doc_id"]] == source]
        assert {(r["source_size"], r["target"]) for r in own} == {(sizes[source], aims[source])}
        assert sum(r["taken"] for r in own) == pytest.approx(aims[source], rel=0.05)
        assert all(0 <= r["taken"] <= 3 * r["size"] for r in own)


def test_ranks_do_not_depend_on_slices(spark, monkeypatch):
    docs = documents(spark, [prose(i % 5, 30) for i in range(200)], ["a", "b"] * 100).selectExpr("doc_id AS id", "source", "text")
    first = sorted(mixing.mix(docs).collect())
    assert len({r["copies"] for r in first}) > 1
    for slices in (1, 7, 100_000):
        monkeypatch.setattr(mixing, "SLICES", slices)
        assert sorted(mixing.mix(docs).collect()) == first


def test_empty_table(spark):
    assert mixing.mix(documents(spark, []).selectExpr("doc_id AS id", "source", "text")).collect() == []
