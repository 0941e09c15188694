"""Clean a corpus and pack it: toxic texts, bad hosts and texts, near copies, then training sequences.

Each stage takes (spark, docs, folder) and returns a DataFrame. Stages but the last keep the
columns of documents; the last returns token pieces with their places in the sequences.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.llm import packing, quality, queries, simhash
from souk.session import prepare, stored

#: Columns that stages read.
READ = ("doc_id", "text", "source")


def _kept(docs: DataFrame, choose: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Rows of `docs` that `choose` returns, unchanged. It sees the columns that no stage reads under
    other names, so a document column may be called like one that a stage adds."""
    names = {c: c if c in READ else f"_document_{i}" for i, c in enumerate(docs.columns)}
    return choose(docs.withColumnsRenamed(names)).select(*[F.col(own).alias(c) for c, own in names.items()])


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a model, fitted to the folder's labels, does not find toxic. Empty texts are scored like others."""
    model = queries.toxicity_model(docs, queries.table(spark, folder, "labels"))
    return _kept(docs, lambda d: model.score(d).filter(F.col("predicted") == 0))


def keep_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents within the quality rules for their source. NULL, empty and very short texts go."""
    return _kept(docs, lambda d: quality.judge(d, keep_text=True).filter("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest doc_id of each group of near copies, repeated rows included."""
    return _kept(docs, simhash.keep_first)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token pieces of all documents with their places in sequences. An empty text is its end token alone."""
    return packing.pack_documents(docs, queries.tokenizer_file("word_bpe_49k.json").read_text("utf-8"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", keep_quality),
    ("near copies", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; what a stage returns is written before the next one starts."""
    docs = prepare(spark).read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
