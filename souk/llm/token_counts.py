"""Count the tokens of every document in flat token files.

A flat file is nothing but token ids one after another; each document ends with an
end-of-document id, and no index tells where. Files are read in blocks, each block is searched
for that id at once, and a running sum over the blocks of a file (how many documents ended
before, and where the last one did) joins documents that reach over block borders.

Which document stands where is written beside each flat file by the task that writes the ids. It
can't be worked out later: Spark may split the table elsewhere when it reads it again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WIDTH = 2  # bytes of an id
BLOCK_BYTES = 1 << 18
#: Most documents of one file.
FILE_ROWS = 1 << 14
#: What a file of places holds for each document: its doc_id, whether it has one, and the end id.
PLACE = np.dtype([("doc_id", "<i8"), ("known", "u1"), ("end", "<u2")])

_ENCODERS: dict[int, tiktoken.Encoding] = {}


def _encoder(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    if len(ranks) not in _ENCODERS:
        _ENCODERS[len(ranks)] = tiktoken.Encoding("flat", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    return _ENCODERS[len(ranks)]


def with_place(docs: DataFrame, file_rows: int) -> DataFrame:
    """doc_id, text, the token file of each document, and its row in the stored table, which gives the order there.

    A token file takes rows of one split of the table, so the task that reads them can write it: no ids are shuffled.
    Splits, and so the files, hold for one read only.
    """
    source = docs.metadataColumn("_metadata")
    row = source["row_index"]
    file = F.xxhash64(source["file_path"], source["file_block_start"], F.floor(row / file_rows))
    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"], file.alias("file"), row.alias("row"))


def write_token_files(docs: DataFrame, ranks: dict[bytes, int], folder: str, file_rows: int = FILE_ROWS) -> None:
    """Write the token ids of all texts as flat files, folder/places=false/file=N/..., little-endian uint16.

    `docs` is read from Parquet files. The id after the last rank ends each document; a NULL or
    empty text is an end mark alone. folder/places=true/file=N/... has a PLACE for each document of file N, in its order.
    """
    end = len(ranks)
    if end >= 1 << 16:
        raise ValueError("ids must fit in two bytes")
    shipped = docs.sparkSession.sparkContext.broadcast(ranks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shipped.value)
        for batch in batches:
            ids = [encoder.encode_to_numpy(t, disallowed_special=()).astype("<u2").tobytes() if t else b""
                   for t in batch.column("text").to_pylist()]
            places = [b"\0" * 9 if i is None else i.to_bytes(8, "little", signed=True) + b"\1" for i in batch.column("doc_id").to_pylist()]
            for is_place, content in ((False, ids), (True, places)):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([is_place] * len(content), pa.bool_()), batch.column("file"), batch.column("row"), pa.array(content, pa.binary())],
                    ["places", "file", "row", "content"])

    encoded = with_place(docs, file_rows).mapInArrow(encode, "places boolean, file bigint, row bigint, content binary")
    # A flat token file is what the text writer makes of raw ids when lines end with the end id.
    (
        encoded.sortWithinPartitions("places", "file", "row").select("places", "file", F.col("content").cast("string"))
        .write.partitionBy("places", "file").option("encoding", "ISO-8859-1")
        .option("lineSep", end.to_bytes(WIDTH, "little").decode("latin-1")).text(folder)
    )


def count_tokens(spark: SparkSession, folder: str, end: int, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """(file, nth, start, n_tokens) of every document in the flat files folder/places=false/file=N/...

    nth counts the documents of a file from 0, start its ids before the document; the end id isn't counted.
    Ids after the last end mark are a document too. Empty files hold none. A file is read by one task.
    """
    files = spark.read.format("binaryFile").load(f"{folder}/places=false").filter("length > 0").select(
        F.col("file").cast("long"), "length", "content")
    starts = F.sequence(F.lit(0).cast("long"), F.floor((F.col("length") - 1) / block_bytes))
    blocks = files.select("file", "length", F.posexplode(F.transform(
        starts, lambda i: F.substring("content", (i * block_bytes + 1).cast("int"), F.lit(block_bytes)))).alias("block", "bytes"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = []
            for length, block, raw in zip(*(batch.column(c).to_pylist() for c in ("length", "block", "bytes")), strict=True):
                ids, first = np.frombuffer(raw, "<u2"), block * block_bytes // WIDTH
                found = np.flatnonzero(ids == end) + first
                if (first + len(ids)) * WIDTH == length and ids[-1] != end:
                    found = np.append(found, first + len(ids))
                ends.append(found)
            yield pa.RecordBatch.from_arrays(
                [batch.column("file"), batch.column("block"), pa.array(ends, pa.list_(pa.int64()))], ["file", "block", "ends"])

    found = blocks.mapInArrow(search, "file bigint, block int, ends array<bigint>")
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    joined = found.withColumns({
        "ended": F.coalesce(F.sum(F.size("ends")).over(before), F.lit(0)),
        "last": F.coalesce(F.max(F.array_max("ends")).over(before), F.lit(-1)),
    })
    starts = F.transform("ends", lambda x, i: F.coalesce(F.get("ends", i - 1), F.col("last")) + 1)
    return joined.select("file", "ended", F.posexplode(F.arrays_zip(starts.alias("start"), F.col("ends").alias("end")))).select(
        "file", (F.col("ended") + F.col("pos")).alias("nth"), F.col("col.start").alias("start"),
        (F.col("col.end") - F.col("col.start")).alias("n_tokens"))


def read_places(spark: SparkSession, folder: str) -> DataFrame:
    """(file, nth, doc_id) of every document in the flat files that write_token_files wrote to `folder`."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, raw in zip(batch.column("file").to_pylist(), batch.column("content").to_pylist(), strict=True):
                found = np.frombuffer(raw, PLACE)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(found), file)), pa.array(np.arange(len(found))),
                     pa.array(found["doc_id"].copy(), mask=found["known"] == 0)], ["file", "nth", "doc_id"])

    files = spark.read.format("binaryFile").load(f"{folder}/places=true").select(F.col("file").cast("long"), "content")
    return files.mapInArrow(read, "file bigint, nth bigint, doc_id bigint")


def document_tokens(docs: DataFrame, ranks: dict[bytes, int], folder: str, file_rows: int = FILE_ROWS) -> DataFrame:
    """doc_id, file, start and n_tokens of every document, counted in flat files written to `folder`.

    `docs` is read from Parquet files; each of its rows gives one row, repeated ones too. An empty table gives none.
    """
    write_token_files(docs, ranks, folder, file_rows)
    spark = docs.sparkSession
    if docs.isEmpty():  # no file was written
        return spark.createDataFrame([], "doc_id bigint, file bigint, start bigint, n_tokens bigint")
    return read_places(spark, folder).join(count_tokens(spark, folder, len(ranks)), ["file", "nth"]).select(
        "doc_id", "file", "start", "n_tokens")
