"""From raw documents to a tokenised training mixture, stage by stage.

Toxic documents go first, then near copies, then passages that earlier
documents already hold.  What is left is mixed to the target weights of its
sources and encoded as tokens.  Every stage works on all that the one before
it kept, as written to storage, so a run can be resumed after any stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.llm import bpe, jaccard_join, mixing, queries, substring_dedup, toxicity
from cartlens.session import fresh_dir
from cartlens.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, learned from ``labels``, scores below one half."""
    model = queries.toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    return toxicity.score_texts(docs, model, into="toxicity").where("toxicity < 0.5").select(docs.columns)


def with_row_keys(docs: DataFrame) -> DataFrame:
    """Documents read from Parquet files with ``row_key``: a number of each row's own, the same at every reading; null without an id."""
    paths = sorted(r.row_file for r in docs.select(F.col("_metadata.file_path").alias("row_file")).distinct().collect())
    files = docs.sparkSession.createDataFrame([(path, k << 40) for k, path in enumerate(paths)], "row_file string, first_key long")
    placed = docs.withColumns({"row_file": F.col("_metadata.file_path"), "row_index": F.col("_metadata.row_index")})
    key = F.when(F.col("doc_id").isNotNull(), F.col("first_key") + F.col("row_index"))
    return placed.join(F.broadcast(files), "row_file").select(*docs.columns, key.alias("row_key"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of every group of near duplicates, and all documents without any.

    Rows are told apart even if they share an id: of equal ones a single row stays.
    """
    keyed = with_row_keys(docs)
    groups = jaccard_join.near_duplicates(keyed, "row_key").select(F.col("doc_id").alias("row_key"), "component_id")
    rows = groups.join(keyed.select("row_key", "doc_id"), "row_key").checkpoint()
    first = rows.groupBy("component_id").agg(F.min(F.struct("doc_id", "row_key")).alias("first")).select("first.row_key")
    copies = rows.join(first, "row_key", "left_anti").select("row_key")
    return keyed.join(copies.hint("shuffle_hash"), "row_key", "left_anti").select(docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages of 50 words and more that an earlier one holds."""
    left = substring_dedup.remove_repeated_passages(docs)
    length = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return left.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the mixture takes, once for every epoch."""
    return mixing.mix_sources(queries.with_domain(docs), queries.MIX_LEVELS, queries.MIX_WEIGHTS).select(docs.columns)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every text's tokens, with its document's id, language and source."""
    encoded = bpe.encode_texts(docs, queries.tokenizer_file())
    return encoded.select("doc_id", "lang", "source", F.expr("octet_length(token_ids) div 4").alias("n_tokens"), "token_ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_copies),
    ("repeated passages", drop_repeated_passages),
    ("source mixture", mix),
    ("tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each result is stored in the shared folder and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = fresh_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
