"""The whole corpus pipeline on a small table."""

from pyspark.sql import functions as F

import corpus_pipeline
from demandspark.llm.exact_dedup import exact_groups


def test_pipeline_encodes_what_its_stages_keep(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    out = corpus_pipeline.run(spark, small_dir)
    kept = docs.join(out, "doc_id")
    assert out.count() == kept.count() == out.select("doc_id").distinct().count() > docs.count() / 2
    assert exact_groups(kept).filter("group_size > 1").isEmpty()
    assert out.filter(~F.col("restored")).isEmpty() and out.filter("n_tokens <> size(token_ids)").isEmpty()
