"""The stages of the corpus pipeline, over documents with columns named like those that stages add."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from souk.session import prepare, stored
from support import data_root


def test_stages_keep_whole_rows(spark, tokenizers_folder):
    folder = data_root("sf0.01")  # has enough toxic labels to calibrate scores with
    docs = prepare(spark).read.parquet(f"{folder}/documents.parquet")
    for name in ("score", "kept", "n_words", "_row"):
        docs = docs.withColumn(name, F.concat(F.lit(f"{name} of "), F.col("doc_id").cast("string")))
    docs = docs.unionByName(docs.filter("doc_id % 5 = 0"))  # repeated rows
    # Only some documents are labelled; the others may be toxic or not.
    clean = {r["doc_id"] for r in spark.read.parquet(f"{folder}/labels.parquet").filter("toxic = 0").collect()}
    whole = {r["doc_id"]: r for r in docs.collect()}
    kept, previous = docs, set(whole)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stored(stage(spark, kept, folder), name.replace(" ", "-"))
        rows = kept.collect()
        assert kept.columns == docs.columns and all(r == whole[r["doc_id"]] for r in rows)
        ids = {r["doc_id"] for r in rows}
        assert ids and ids <= previous
        if name == "toxicity":
            assert len((previous - ids) & clean) <= 0.02 * len(clean)
        previous = ids
    assert len(rows) == len(previous) == len({r["text"] for r in rows})
    pieces = corpus_pipeline.STAGES[-1][1](spark, kept, folder)
    assert {r["doc_id"] for r in pieces.select("doc_id").collect()} == previous
