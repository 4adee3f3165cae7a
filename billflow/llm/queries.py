"""The corpus operators applied to a folder of tables (``documents``, ``pages``,
``labels``, ``benchmark``), each over its whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from billflow.llm import (bpe, contamination, disclosure, exact_dedup, language, lexical_search, line_dedup, passages, quality, set_join,
                          warc)
from billflow.llm.storage import bound_batches
from billflow.session import fresh_workspace


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    bound_batches(spark)
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def _fold(doc_id: str, folds: int) -> Column:
    """Number of the fold that a document belongs to."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def _text_sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def exact_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its group of equal texts and whether it stays."""
    return exact_dedup.exact_duplicates(_table(spark, sf_dir, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256")


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to web archives, read these back and list their records."""
    path = f"{fresh_workspace(spark, 'corpus')}/pages.warc"
    warc.write_warc(_table(spark, sf_dir, "pages"), path)
    records = warc.read_warc(spark, path)
    header, http = F.col("header"), F.col("http_header")
    is_revisit = header["warc-type"] == "revisit"
    return records.select(
        warc.record_id(header["warc-record-id"]).alias("page_id"),
        F.when(is_revisit, http["content-length"].cast("long")).otherwise(F.octet_length("payload").cast("long")).alias("payload_bytes"),
        F.when(is_revisit, F.substring_index(header["warc-payload-digest"], ":", -1)).otherwise(F.sha1("payload")).alias("payload_digest"),
        header["warc-type"].alias("record_type"),
        F.when(is_revisit, warc.record_id(header["warc-refers-to"])).alias("refers_to"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, by a model that never saw a quarter of them."""
    docs = _table(spark, sf_dir, "documents").withColumn("held_out", F.coalesce(_fold("doc_id", 4) == 2, F.lit(False)))
    model = language.train_language_model(docs.where("not held_out"))
    return language.identify_languages(docs.select("doc_id", "held_out", "text"), model).drop("text")


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and digest of the personal data in every document, and all spans to hide."""
    spans = disclosure.find_disclosures(_table(spark, sf_dir, "documents"))
    base = F.filter("spans", lambda s: s["kind"] != disclosure.TERM)
    listed = lambda column: F.array_join(F.transform(column, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    kinds = F.transform("spans", lambda s: s["kind"])
    return spans.select("doc_id", *[(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
                                    for kind in disclosure.KINDS],
                        _text_sha256(listed(base)).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents grouped by a similarity of 0.85 over runs of four words."""
    return set_join.near_duplicates(_table(spark, sf_dir, "documents"), n=4, percent=85).drop("body")


def repeated_passage_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the 50-word passages that an earlier one has."""
    return passages.drop_repeated_passages(_table(spark, sf_dir, "documents"), window=50).select(
        "doc_id", "n_words", "n_removed", _text_sha256(F.col("kept_text")).alias("kept_sha256"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document, by a model that never saw the labels of a fifth of them."""
    labels = _table(spark, sf_dir, "labels")
    docs = _table(spark, sf_dir, "documents").withColumn("held_out", F.coalesce(_fold("doc_id", 5) == 0, F.lit(False)))
    model = quality.train_quality_model(docs, labels.where(_fold("doc_id", 5) != 0))
    return (quality.score_quality(docs.select("doc_id", "held_out", "text"), model).drop("text")
            .withColumn("predicted", (F.col("score") >= 0.3).cast("int")))


def common_line_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the lines found in at least ten documents."""
    found = line_dedup.repeated_lines(_table(spark, sf_dir, "documents"), min_docs=10)
    return line_dedup.with_kept_text(found).select("doc_id", "n_lines", "n_dropped", _text_sha256(F.col("kept_text")).alias("kept_sha256"))


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode every document with a byte-level BPE vocabulary and decode it again."""
    definition = bpe.tokenizer_definition()
    ids = bpe.encode_texts(_table(spark, sf_dir, "documents").select("doc_id", "text"), definition).drop("text")
    return bpe.decode_ids(ids, definition).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), _text_sha256(F.col("decoded")).alias("decoded_sha256"))


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold ten-word passages of benchmark items."""
    report = contamination.contamination_report(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))
    return report.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                         _text_sha256(F.array_join("item_ids", ",")).alias("items_sha256"), "contaminated")


def ranked_benchmark_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return lexical_search.search(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"), k=10)
