"""The corpus pipeline, stage by stage, over a small dataset."""

from pyspark.sql import functions as F

import corpus_pipeline
from saaslens.llm.decontaminate import find_leaks
from saaslens.llm.pii import base_spans


def test_stages_keep_their_promises(spark, data_dir):
    first = spark.read.parquet(f"{data_dir}/documents.parquet")
    # A public sentence in a language that the documents don't have.
    foreign = "Bütün insanlar özgür, onur ve haklar bakımından eşit doğarlar. Akıl ve vicdana sahiptirler "
    foreign += "ve birbirlerine karşı kardeşlik zihniyeti ile hareket etmelidirler."
    strange = first.limit(3).withColumn("text", F.lit(foreign)).withColumn("doc_id", -F.col("doc_id") - 1).withColumn("lang", F.lit(None).cast("string"))
    docs = first.unionByName(strange)
    counts = []
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, data_dir).cache()
        counts.append(docs.count())
        if name != "pieces":
            assert docs.dtypes == first.dtypes
        if name == "personal_data":
            texts = [r.text for r in docs.select("text").collect()]
    assert counts[0] == first.count() > counts[1] > counts[2] == counts[3] == counts[4] > 0.8 * counts[0]
    assert not any(found for t in texts for found in base_spans(t).values())
    assert docs.where("not lossless").isEmpty()
    kept = first.join(docs.select("doc_id"), "doc_id", "left_semi")
    assert find_leaks(kept, spark.read.parquet(f"{data_dir}/benchmark.parquet")).isEmpty()
    assert docs.select(F.countDistinct("doc_id")).first()[0] == counts[-1]


def test_odd_rows_pass_the_pipeline(spark, data_dir):
    """Documents with null, empty and repeated values in every column."""
    docs = spark.read.parquet(f"{data_dir}/../odd/documents.parquet")
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, f"{data_dir}/../odd")
    assert docs.count() > 0
