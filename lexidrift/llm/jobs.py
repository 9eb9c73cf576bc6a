"""Corpus jobs over a folder of tables; each takes ``(spark, data_dir)`` and returns a DataFrame.

Tables: ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text) and ``pages`` (page_id, url, html).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexidrift.llm import (collocations, decontamination, jaccard_join, language_id, license_scan, line_quality, lm_scoring, sharding,
                           site_quality, source_mixing, token_alignment, token_codes, toxicity)
from lexidrift.llm.storage import RunFolder
from lexidrift.sources.tables import read_table

TOXIC_FROM = 0.7
SHARDS = 24
# Labelled texts from which the words of each language are counted.
DOMAIN_ROWS = 30_000


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose word trigrams overlap by 90 % or more."""
    return jaccard_join.jaccard_join(_documents(spark, data_dir), size=3, percent=90)


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in each document."""
    found = license_scan.scan_licenses(_documents(spark, data_dir), ["doc_id"])
    return found.select("document.doc_id", "found.*").drop("detections")


def target_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each document reads like the documents labelled good."""
    good = read_table(spark, data_dir, "labels").filter("quality = 1").select("doc_id", F.lit(True).alias("is_target")).distinct()
    return lm_scoring.score_cross_entropy(_documents(spark, data_dir).join(good, "doc_id", "left"))


def page_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of each web page from its text, its host and its section of the host."""
    classifier = site_quality.fit_classifier(_documents(spark, data_dir), read_table(spark, data_dir, "labels"))
    return site_quality.judge_pages(read_table(spark, data_dir, "pages"), classifier)


def labelled_languages(spark: SparkSession, data_dir: str, rows: int = DOMAIN_ROWS) -> DataFrame:
    """Texts of labelled documents with their language as the domain; at most ``rows`` of them, chosen by hash."""
    known = read_table(spark, data_dir, "labels").select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return (read_table(spark, data_dir, "documents").join(F.broadcast(known), "doc_id", "left_semi")
            .select("text", F.col("lang").alias("domain")))


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often to use each document so that small languages get a larger share of the tokens."""
    return source_mixing.mix_sources(_documents(spark, data_dir), labelled_languages(spark, data_dir))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that lie in passages of benchmark items."""
    found = decontamination.find_contamination(
        _documents(spark, data_dir), read_table(spark, data_dir, "benchmark"), ["doc_id"])
    return found.select("document.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def content_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line statistics of each document and whether it is mostly content."""
    docs = _documents(spark, data_dir)
    model = line_quality.fit_line_model(docs, read_table(spark, data_dir, "labels"))
    return line_quality.judge_lines(docs, model, ["doc_id"]).select("document.doc_id", "found.*").drop("content_lines")


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    return toxicity.fit_toxicity(toxicity.learnable_labels(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document, by a model that has not seen the held-out third."""
    scored = toxicity.score_toxicity(_documents(spark, data_dir), toxicity_model(spark, data_dir), ["doc_id"])
    return scored.select("document.doc_id", toxicity.is_held_out(F.col("document.doc_id")).alias("held_out"), "score",
                         (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of each document; shards are nearly equal in bytes and equal texts stay together."""
    docs = _documents(spark, data_dir).withColumn("text_crc32", F.crc32(F.coalesce("text", F.lit(""))))
    return sharding.shard_documents(docs, SHARDS).select(
        "document.doc_id", "size", "document.text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def tokenizer_file() -> str:
    """The byte-level BPE vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def encode_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Write token files of ``docs`` and return the place of each document, read back from them."""
    folder = RunFolder(spark, "token-codes")
    return token_codes.read_token_index(token_codes.write_token_files(docs, tokenizer_file(), folder))


def token_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, length and checksum of each document's token ids in the written files."""
    return encode_documents(spark, _documents(spark, data_dir))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers align in each document, and how common their links are."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        pieces = file.read()
    found = token_alignment.align_texts(_documents(spark, data_dir), tokenizer_file(), pieces, ["doc_id"]).select("document.doc_id", "found.*")
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    return token_alignment.rate_links(
        found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", digest, "pairs", "times"), RunFolder(spark, "token-alignment"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each document, by a model that has not seen the held-out quarter."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = language_id.fit_languages(docs.filter(~language_id.is_held_out(F.col("doc_id"))))
    return language_id.label_languages(docs, model, ["doc_id"]).select(
        "document.doc_id", language_id.is_held_out(F.col("document.doc_id")).alias("held_out"), "found.lang_pred", "found.score")


def tight_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words are bound most tightly."""
    return collocations.mine_collocations(read_table(spark, data_dir, "documents").select("lang", "text"))
