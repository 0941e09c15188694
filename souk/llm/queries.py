"""The operators applied to the tables of one folder: one function of (spark, folder) for each."""

from __future__ import annotations

import base64
import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.llm import hard_negatives as negatives
from souk.llm import collocations, licences, packing, quality, related_packing, shards, simhash, token_counts, topk, toxicity, unigram, url_filter
from souk.session import prepare, work_dir

URL_RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"),
             ("allow", "com/fr/"), ("block", "com/de/")]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return prepare(spark).read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> Path:
    """A vocabulary file in the folder that TOKENIZER_DIR names; it is read here and sent to the executors."""
    return Path(os.environ["TOKENIZER_DIR"], name)


def byte_ranks(path: Path) -> dict[bytes, int]:
    return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, path.read_bytes().splitlines())}


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, counted in flat token files: doc_id, file, start, n_tokens."""
    docs = table(spark, folder, "documents")
    return token_counts.document_tokens(docs, byte_ranks(tokenizer_file("byte_bpe_50k.tiktoken")), work_dir(spark, "token-files"))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Most likely pieces of every text, and the text they decode to: doc_id, ids, text."""
    model = tokenizer_file("piece_bpe_32k.model").read_bytes()
    return unigram.decode(unigram.encode(table(spark, folder, "documents"), model), model)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """A shard from 0 to 23 and a place in it for every document, shards nearly equal in bytes."""
    return shards.shard_documents(table(spark, folder, "documents"), 24).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every text, and whether its own rules and its source's verdict keep it."""
    judged = quality.judge(table(spark, folder, "documents").select("doc_id", "source", "text"))
    return judged.select("doc_id", *quality.MEASURES, "base_failed", "kept")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Places of all documents' tokens in sequences of at most 2,048."""
    vocabulary = tokenizer_file("word_bpe_49k.json").read_text("utf-8")
    pieces = packing.stored_pieces(table(spark, folder, "documents"), vocabulary, with_ids=False)
    return packing.pack(pieces).select("doc_id", "piece", "start", F.col("length").cast("long").alias("length"),
                                       "ids_crc32", "sequence_id", "offset")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 highest inner products of every twentieth vector with all others."""
    vectors = topk.scaled_vectors(table(spark, folder, "embeddings"), "vec_id", "embedding", 64)
    found = topk.nearest_vectors(vectors, vectors.filter(F.col("id") % 20 == 0), 20)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def page_verdicts(pages: DataFrame, listed: DataFrame) -> DataFrame:
    """Whether each page's address is allowed: URL_RULES first, then the list of blocked addresses."""
    return url_filter.judge_urls(pages, listed, URL_RULES)


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Documents, and lines of documents, that are known licence texts or notices."""
    return licences.find_licences(table(spark, folder, "documents"), licences.known_licences(spark))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and the group of near copies that it belongs to."""
    return simhash.near_duplicates(table(spark, folder, "documents"))


def held_out(doc_id: Column) -> Column:
    """Documents whose labels are kept for judging the scores."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    return toxicity.fit_toxicity(docs, labels.filter(~held_out(F.col("doc_id"))))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document: doc_id, held_out, score, predicted."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    model = toxicity_model(docs, table(spark, folder, "labels"))
    return model.score(docs).select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
                                    "score", "predicted")


def mined_negatives(embeddings: DataFrame) -> DataFrame:
    """Hard negatives of every hundredth vector: rows of other labels that score 80 to 100% of a positive's score."""
    labelled = embeddings.filter("label is not null").select("vec_id", "label", "embedding")
    scaled = topk.scaled_vectors(labelled, "vec_id", "embedding", 256, "label")
    mined = negatives.hard_negatives(scaled, scaled.filter(F.col("id") % 100 == 0))
    return mined.withColumn("rank", F.col("rank").cast("int"))


def bound_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of every language that hold together best."""
    return collocations.collocations(table(spark, folder, "documents"))


def related_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Places of all documents' tokens in sequences of 4,096, each filled with related documents."""
    vocabulary = tokenizer_file("word_bpe_49k.json").read_text("utf-8")
    return related_packing.pack_related(table(spark, folder, "documents"), vocabulary, with_ids=False).drop("ids")
