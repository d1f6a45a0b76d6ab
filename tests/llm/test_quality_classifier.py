import numpy as np
import pytest

from smogline.llm import quality_classifier
from tests.conftest import data_dir
from tests.llm.rows import ODD_TEXTS, documents, prose


def test_prior_is_estimated_from_a_mixture():
    chance = np.random.default_rng(1)
    positive = chance.normal(2, 1, 5000)
    unlabelled = np.concatenate([chance.normal(2, 1, 3500), chance.normal(-2, 1, 1500)])
    assert quality_classifier.class_prior(positive, unlabelled) == pytest.approx(0.7, abs=0.07)


def test_fit_separates_without_negative_labels():
    good = np.array([quality_classifier.measurements(prose(i, 50 + i)) for i in range(300)])
    junk = np.array([quality_classifier.measurements(prose(i, 50 + i).replace(" ", "### ")) for i in range(100)])
    model = quality_classifier.fit(good[::2], np.vstack([good[1::2], junk[:50]]))
    assert (model.scores(good) >= quality_classifier.THRESHOLD).mean() > 0.98
    assert (model.scores(junk[50:]) < quality_classifier.THRESHOLD).mean() > 0.98


def test_held_out_accuracy(spark):
    tables = f"{data_dir()}/sf0.01"
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    rows = quality_classifier.quality_report(spark, tables).where("held_out").join(labels, "doc_id").collect()
    assert np.mean([r["predicted"] == r["quality"] for r in rows]) > 0.95


def test_odd_texts_and_missing_labels(spark, scratch):
    documents(spark, ODD_TEXTS).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    rows = quality_classifier.quality_report(spark, scratch).collect()
    assert [(r["score"], r["predicted"]) for r in rows] == [(0.5, 1)] * len(ODD_TEXTS)
