"""The corpus operators applied to whole tables, as functions of ``(spark, data_dir)``.

Tables: ``documents`` (doc_id, text, lang, source, n_chars), ``pages``
(page_id, url, html), ``labels`` (doc_id, quality, toxic) and ``embeddings``
(vec_id, embedding, label).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.llm import bpe, embedding_dedup, fingerprints, jaccard_join, language, mixing, phrases
from cartlens.llm import substring_dedup, suffix_dedup, top_products, toxicity, vector_codes, warc
from cartlens.llm.training import fold
from cartlens.session import fresh_dir
from cartlens.sources.tables import read_table

#: One source is a bulk crawl, all others are picked collections.
CRAWL_SOURCE = "src0"
MIX_LEVELS = ("domain", "lang", "source")
MIX_WEIGHTS = {"domain": {"crawl": 0.4, "picked": 0.6}, "lang": {"en": 0.4, "de": 0.2, "fr": 0.2, "es": 0.2}}


def tokenizer_file() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def with_domain(docs: DataFrame) -> DataFrame:
    return docs.withColumn("domain", F.when(F.col("source") == CRAWL_SOURCE, "crawl").otherwise("picked"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents a training run of as many tokens as the corpus reads, and how often."""
    docs = with_domain(read_table(spark, data_dir, "documents"))
    mixed = mixing.mix_sources(docs, MIX_LEVELS, MIX_WEIGHTS)
    return mixed.select("doc_id", "epoch", *MIX_LEVELS, "n_tokens")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words and more that several documents share."""
    return suffix_dedup.repeated_passages(read_table(spark, data_dir, "documents"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every text's tokens and of the text decoded from them."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    encoded = bpe.encode_texts(docs, tokenizer_file()).drop("text")
    decoded = bpe.decode_tokens(encoded, tokenizer_file())
    return decoded.select(
        "doc_id",
        F.expr("octet_length(token_ids) div 4").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages written as archives without repeated payloads, as read back from them."""
    path = fresh_dir(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), path)
    records = warc.read_archives(spark, path, payloads=False)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def toxicity_model(docs: DataFrame, labels: DataFrame) -> dict:
    """Learned from the labelled documents of four folds in five."""
    used = labels.where(fold("doc_id", 5) != 0).select("doc_id", F.col("toxic").alias("label"))
    return toxicity.learn(docs.select("doc_id", "text"), used)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each text is toxic; one fold in five is held out from learning."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    scored = toxicity.score_texts(docs, toxicity_model(docs, read_table(spark, data_dir, "labels")), into="score")
    return scored.select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def text_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each text; one fold in four is held out from learning."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text", "lang"])
    labels = docs.where((fold("doc_id", 4) != 2) & F.col("lang").isNotNull()).select("doc_id", F.col("lang").alias("label"))
    found = language.tell_languages(docs, language.learn(docs, labels))
    return found.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score", "trusted")


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of at least 0.9."""
    return embedding_dedup.near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share three quarters of their word shingles."""
    return jaccard_join.near_duplicates(read_table(spark, data_dir, "documents"))


def passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every text without the passages that an earlier document holds."""
    left = substring_dedup.remove_repeated_passages(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.encode(words, "UTF-8"), 256).alias("kept_sha256"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all texts and of edited versions, and how alike they are."""
    found = fingerprints.fingerprints_with_edits(read_table(spark, data_dir, "documents"))
    return found.withColumn("edited", F.sha2(F.encode("edited", "UTF-8"), 256)).withColumnRenamed("edited", "edited_sha256")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors with the largest inner products for every fiftieth vector."""
    vectors = read_table(spark, data_dir, "embeddings", ["vec_id", "embedding"])
    return top_products.top_products(vectors, vectors.where("vec_id % 50 = 0"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each language's phrases of two and three words that go together most."""
    return phrases.collocations(read_table(spark, data_dir, "documents", ["text", "lang"]))


def vector_code_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """A code of four bytes for every embedding, with what it loses, and a digest of the codebooks."""
    coded, books = vector_codes.compress_vectors(read_table(spark, data_dir, "embeddings", ["vec_id", "embedding", "label"]))
    digest = F.lit(vector_codes.codebooks_digest(books)).alias("codebooks_sha256")
    return coded.select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", digest)
