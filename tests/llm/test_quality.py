import numpy as np
from pyspark.sql import functions as F

from paysift.llm.quality import document_quality, fit_quality, fit_trees, keep_good_documents, score_quality


def ranked_right(scores: np.ndarray, labels: np.ndarray) -> float:
    """Share of pairs of a good and a bad row in which the good one scores higher."""
    good, bad = scores[labels == 1], scores[labels == 0]
    return float(((good[:, None] > bad).mean() + (good[:, None] >= bad).mean()) / 2)


def test_held_out_documents_are_ranked(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("quality is not null")
    rows = document_quality(spark, folder).where("held_out").join(labels, "doc_id").select("score", "quality", "predicted").toPandas()
    assert ranked_right(rows["score"].to_numpy(), rows["quality"].to_numpy()) >= 0.98
    assert (rows["predicted"] == rows["quality"]).mean() >= 0.97


def test_trees_learn_an_exclusive_or():
    rng = np.random.default_rng(5)
    rows = rng.random((4000, 3))
    labels = ((rows[:, 0] > 0.5) ^ (rows[:, 1] > 0.3)).astype(float)
    trees = fit_trees(rows[:3000], labels[:3000])
    assert ((trees.scores(rows[3000:]) > 0.5) == labels[3000:]).mean() > 0.97


def test_odd_rows_and_missing_labels(spark):
    rows = [(1, None), (2, ""), (3, "a b c"), (3, "a b c"), (4, "x" * 200_000), (5, "\n\n")]
    documents = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(1, 1), (2, None), (None, 0)], "doc_id long, quality int")
    for known in (labels, labels.limit(0)):
        found = {r["id"]: r["score"] for r in score_quality(documents, fit_quality(documents, known)).collect()}
        assert found[1] == found[2] and all(0 <= score <= 1 for score in found.values())
    assert score_quality(documents.limit(0), fit_quality(documents, labels)).count() == 0


def test_filter_keeps_good_documents(spark, sf_dir):
    documents, labels = (spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("documents", "labels"))
    kept = keep_good_documents(documents, labels)
    assert kept.schema == documents.schema
    share = labels.join(kept, "doc_id", "left").groupBy("quality").agg(F.avg(F.col("text").isNotNull().cast("int")))
    share = dict(share.collect())
    assert share[1] > 0.97 and share[0] < 0.2
