"""Boosted trees learn from all rows, whatever their order, and keep little of each."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import functions as F

from paysift.operators import boosting


def test_trees_learn_the_same_from_rows_in_any_order(spark, work_dir, monkeypatch):
    """The label needs both columns, and its limits lie between few values."""
    rows = spark.range(4000).select(
        (F.col("id") % 40).cast("double").alias("a"), F.floor(F.col("id") / 100).cast("double").alias("b")
    )
    rows = rows.withColumn("label", ((F.col("a") > 31) != (F.col("b") > 11)).cast("double"))
    monkeypatch.setattr(boosting, "ROWS_IN_TASK", 1000)
    monkeypatch.setattr(boosting, "TREES_AT_ONCE", 2)
    trees = Pipeline(stages=[boosting.BoostedTrees(["a", "b"], trees=5, depth=3)])
    model = trees.fit(rows.repartition(5))
    other = trees.fit(rows.orderBy(F.desc("id")).coalesce(1))
    assert model.stages[0].getOrDefault("trees") == other.stages[0].getOrDefault("trees")

    model.write().save(f"{work_dir}/trees")
    found = PipelineModel.load(f"{work_dir}/trees").transform(rows).selectExpr("label", "probability").collect()
    assert all((row.probability[1] > 0.5) == (row.label == 1) for row in found)


def test_training_keeps_few_bytes_of_a_row(spark, monkeypatch):
    kept = []
    frame = type(spark.range(1))
    persist = frame.persist
    monkeypatch.setattr(frame, "persist", lambda rows, *level: kept.append(rows) or persist(rows, *level))
    rows = spark.range(1000).selectExpr("double(id) a", "double(id % 7) b", "double(id > 900) label")
    boosting.BoostedTrees(["a", "b"], trees=1, depth=1).fit(rows)
    sizes = kept[0].selectExpr("sum(length(bins) + length(label) + length(total))").first()[0]
    assert sizes == 1000 * (2 + 1 + 4)
