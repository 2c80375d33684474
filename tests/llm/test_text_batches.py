"""How much text one Python worker gets at once."""

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

import corpus_pipeline


def test_long_texts_reach_python_in_small_batches(spark, documents, tmp_path):
    docs = documents([(1, "a text of its own"), (2, "and another one")])
    spark.createDataFrame([(1, 1), (2, 0)], StructType([
        StructField("doc_id", LongType()), StructField("quality", LongType())])).write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.keep_good(spark, docs, str(tmp_path)).columns == docs.columns
    size = F.pandas_udf(lambda texts: pd.Series([texts.str.len().sum()] * len(texts)), "long")
    texts = spark.range(0, 3000, 1, 1).select(F.repeat(F.lit("x"), 10_000).alias("text"), "id")
    assert texts.select(size("text").alias("n")).agg(F.max("n")).first()[0] < 8_000_000
