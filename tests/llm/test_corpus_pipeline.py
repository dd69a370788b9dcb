from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_columns_and_most_documents(spark, data_root):
    for name in ("sf0.01", "odd"):
        packed = corpus_pipeline.run(spark, f"{data_root}/{name}")
        documents = spark.read.parquet(f"{data_root}/{name}/documents.parquet")
        kept = packed.select("doc_id").distinct()
        assert 0.5 * documents.count() < kept.count() < documents.count()
        assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 2048").count() == 0


def test_empty_table(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        after = stage(spark, docs, sf_dir)
        assert after.count() == 0
        assert name == "packing" or after.schema == docs.schema
