import numpy as np
from pyspark.sql import functions as F

from smogline.llm import toxicity
from tests.conftest import data_dir
from tests.llm.rows import ODD_TEXTS, documents, prose

# "zogg" is a made-up insult.
GRAMMAR = toxicity.Grammar({"zogg": 4.0})


def test_clauses_weigh_attacks_by_scope():
    score = {t: GRAMMAR.score(t) for t in (
        "ba zoggish ke.", "ba ke mo.", "never a zogg ke.", "ba said zogg ke.", "you zogg!", "they will kill you", "kill ba",
    )}
    assert score["you zogg!"] > score["ba zoggish ke."] > toxicity.THRESHOLD
    assert score["they will kill you"] > toxicity.THRESHOLD
    assert max(score["never a zogg ke."], score["ba said zogg ke."], score["kill ba"]) < 0.5
    assert score["ba ke mo."] == GRAMMAR.score(None) == GRAMMAR.score("") == min(score.values())


def test_each_language_has_its_words():
    # Made-up sentences; the insult is no real word.
    threats = ["I will kill you", "je vais te tuer", "je vais vous tuer", "ich werde dich töten", "ich werde sie töten",
               "te voy a matar", "voy a matarte"]
    harmless = ["I will not kill you", "je ne vais pas te tuer", "vous allez tuer le temps", "tu n'es pas un zogg", "ba a dit zogg",
                "ich werde dich nicht töten", "sie werden zeit töten", "du bist kein zogg", "ba sagte zogg",
                "nunca voy a matarte", "ba dijo zogg"]
    assert [t for t in threats if GRAMMAR.score(t) <= toxicity.THRESHOLD] == []
    assert [t for t in harmless if GRAMMAR.score(t) >= 0.5] == []
    for aimed in ("tu es un zogg", "du bist ein zogg", "eres un zogg"):
        assert GRAMMAR.score(aimed) > GRAMMAR.score("ba zogg")


def test_score_does_not_depend_on_the_language_column(spark, scratch):
    texts = ["I will kill you tonight", "ich werde dich töten", "ba ke mo", None]
    for lang in ("en", "de", None):
        docs = documents(spark, texts).withColumn("lang", F.lit(lang))
        docs.write.parquet(f"{scratch}/{lang}/documents.parquet")
        spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/{lang}/labels.parquet")
    results = [sorted(toxicity.toxicity_report(spark, f"{scratch}/{lang}").collect()) for lang in ("en", "de", None)]
    assert results[0] == results[1] == results[2]
    assert [r["predicted"] for r in results[0]] == [1, 1, 0, 0]


def test_short_insults_are_learned_as_whole_words(spark):
    # "zog" is a made-up insult; "zogan" a harmless word that starts like it.
    texts = [f"{prose(i, 30)} {prose(1000 + i, 1)[:-1]} zog ba" for i in range(60)] + [prose(i, 40) + " zogan" for i in range(200, 400)]
    labels = spark.createDataFrame([(i, 1, int(i < 60)) for i in range(len(texts))], "doc_id long, quality int, toxic int")
    found = toxicity.learn_insults(documents(spark, texts).select("doc_id", "text"), labels)
    assert "zog$" in found
    grammar = toxicity.Grammar(found)
    assert grammar.score("you zog") > toxicity.THRESHOLD > grammar.score("you zogan")


def test_scope_ends_with_the_clause():
    assert GRAMMAR.score("never ba. zogg ke") == GRAMMAR.score("zogg ke")


def test_stems_are_learned_but_copied_words_are_not(spark):
    toxic = [prose(i, 40) + f" {prose(1000 + i, 1)[:-1]} zogg{'aeiou'[i % 5]} ba" for i in range(60)]
    copied = ["unusual wording of one text " + prose(7, 40)] * 20
    texts = toxic + copied + [prose(i, 60) for i in range(200, 500)]
    labels = spark.createDataFrame([(i, 1, int(i < 80)) for i in range(len(texts))], "doc_id long, quality int, toxic int")
    found = toxicity.learn_insults(documents(spark, texts).select("doc_id", "text"), labels)
    assert "zogg" in found
    assert not any("unusual".startswith(s) or "wording".startswith(s) for s in found)


def test_held_out_accuracy(spark):
    tables = f"{data_dir()}/sf0.1"
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    rows = toxicity.toxicity_report(spark, tables).where("held_out").join(labels, "doc_id").collect()
    assert np.mean([r["predicted"] for r in rows if r["toxic"]]) > 0.9
    assert np.mean([r["predicted"] for r in rows if not r["toxic"]]) < 0.02


def test_odd_texts_and_missing_labels(spark, scratch):
    documents(spark, ODD_TEXTS).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    rows = toxicity.toxicity_report(spark, scratch).collect()
    assert [r["predicted"] for r in rows] == [0] * len(ODD_TEXTS)


def test_no_documents(spark, scratch):
    documents(spark, []).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    assert toxicity.toxicity_report(spark, scratch).count() == 0
