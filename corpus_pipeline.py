"""Prepare a corpus for training: from raw documents to token ids.

Each stage works on what the one before it kept. Documents of low quality go first,
then copies, then near copies, then documents that quote benchmark items; what stays is
encoded. ``run`` writes every stage's documents as Parquet to the shared folder, so a
lost executor costs at most the stage that is running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billflow.llm import bpe, contamination, exact_dedup, quality, set_join
from billflow.llm.storage import bound_batches, saved, without_documents

#: Documents whose chance of good quality is lower are rejected.
MIN_QUALITY = 0.3


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, trained on ``labels``, accepts."""
    bound_batches(spark)
    model = quality.train_quality_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality.score_quality(docs, model, score_col="_quality").where(F.col("_quality") >= MIN_QUALITY).drop("_quality")


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of equal texts."""
    return exact_dedup.drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group with a similarity of 0.8 over runs of five words: the
    one with the smallest id. Rows count singly, so ids may be missing or repeated."""
    rows = saved(docs.withColumn("_row", F.monotonically_increasing_id()), "rows")
    groups = set_join.near_duplicates(rows, n=5, percent=80, id_col="_row").select(F.col("doc_id").alias("_row"), "component_id")
    members = saved(groups.join(rows.select("_row", "doc_id"), "_row"), "members")
    kept = members.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_row")).alias("first"))
    dropped = saved(members.join(kept.select("first._row"), "_row", "left_anti").select("_row"), "dropped")
    return rows.join(dropped, "_row", "left_anti").drop("_row")


def without_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no ten-word passage of a benchmark item."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return without_documents(docs, contamination.find_passages(docs, items, length=10))


def with_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with their ``token_ids`` (binary, see ``bpe``) and ``n_tokens``."""
    bound_batches(spark)
    ids = bpe.encode_texts(docs.drop("n_tokens"), bpe.tokenizer_definition())
    return ids.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


STAGES = [
    ("quality", good_quality),
    ("exact duplicates", without_copies),
    ("near duplicates", without_near_copies),
    ("benchmark items", without_benchmark_items),
    ("token ids", with_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
