"""Phrases whose words stand together far more often than chance would put them.

Every word starts one window of up to five words, filled up with empty words where its piece of text
ends. Only these windows are counted. A phrase occurs once for every window it begins, so rolling the
counts up over ever shorter beginnings gives the exact counts of all phrases, single words and the whole.

Windows end early where no frequent phrase can go on: phrases are first counted in a table of hashed
counters, and one whose counter stays below the threshold is rarer than that. Most windows then hold one
word, which a task sums up before it hands them on. Counters shared by several phrases can only let a
window run on needlessly, never change a count; in very large corpora this happens more often.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.operators.ranking import top_per_group
from souk.session import stored

LONGEST = 5
WORDS = [f"w{n + 1}" for n in range(LONGEST)]
#: One counter for so many bytes of text, and the most there are: as bits they make 16 MB for every executor.
BYTES_A_COUNTER = 64
MOST_COUNTERS = 1 << 27
#: Counters handed on together.
SLICE = 4096

_LOWER = np.arange(256, dtype="u1")
_LOWER[65:91] += 32
_GAP = np.zeros(256, bool)
_GAP[list(b" \t")] = True
_STOP = np.zeros(256, bool)
_STOP[list(b".,;:!?\n\x0b\x0c\r")] = True


class _Words:
    """The words of a batch of texts: `code` numbers them in `known`, `joined` tells whether the next one follows in the same piece."""

    def __init__(self, batch: pa.RecordBatch):
        texts = pc.fill_null(batch.column("text"), "")
        edges = np.frombuffer(texts.buffers()[1], "i4")[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", "u1")[: edges[-1]]
        stops, inside = _STOP[data], np.zeros(len(data) + 2, bool)
        inside[1:-1] = ~(_GAP[data] | stops)
        rows = edges[(edges > 0) & (edges < len(data))]
        begins, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
        begins[rows] |= inside[rows + 1]
        ends[rows - 1] |= inside[rows]
        begins[: edges[0]] = ends[: edges[0]] = False
        start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        # Words and the gaps between them take turns; every other value is a word.
        turns = np.column_stack([start, end]).astype("i4").ravel()
        spans = pa.StringArray.from_buffers(max(0, len(turns) - 1), pa.py_buffer(turns), pa.py_buffer(_LOWER[data]))
        found = spans.take(pa.array(np.arange(0, len(spans), 2))).dictionary_encode()
        self.known, self.code = found.dictionary, np.asarray(found.indices)
        row = np.searchsorted(edges, start, "right") - 1
        stopped = np.searchsorted(np.flatnonzero(stops), start)
        self.joined = np.append((row[1:] == row[:-1]) & (stopped[1:] == stopped[:-1]), False)[: len(start)]
        langs = batch.column("lang").dictionary_encode()
        self.langs, self.lang = langs.dictionary, np.asarray(langs.indices)[row]

    def phrases(self, counters: int, frequent: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Where phrases of 2, 3, ... words start, and their counters. With `frequent`, only phrases whose bit is set,
        and longer ones beginning with them."""
        word, lang = (pd.util.hash_array(np.asarray(x, dtype=object), categorize=False) for x in (self.known, self.langs))
        at, mixed = np.arange(len(self.code)), word[self.code] + lang[self.lang]
        for k in range(1, LONGEST):
            goes_on = self.joined[at + k - 1]
            at = at[goes_on]
            mixed = mixed[goes_on] * np.uint64(0x9E3779B97F4A7C15) + word[self.code[at + k]]
            spread = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
            counter = (spread >> np.uint64(65 - counters.bit_length())).astype("i8")
            if frequent is not None:
                found = (frequent[counter >> 3] >> (7 - (counter & 7)) & 1).astype(bool)
                at, mixed, counter = at[found], mixed[found], counter[found]
            yield at, counter


def frequent_phrases(docs: DataFrame, counters: int, least: int) -> np.ndarray:
    """One bit for every counter of phrases, set where it reaches `least` (255 at most)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(counters, "u2")
        for batch in batches:
            for _, found in _Words(batch).phrases(counters):
                for some in np.array_split(found, len(found) // 50_000 + 1):  # too few to overflow
                    np.add.at(sums, some, np.uint16(1))
                    sums[some] = np.minimum(sums[some], least)
        slices = sums.reshape(-1, SLICE)
        used = np.flatnonzero(slices.any(axis=1))
        for some in np.array_split(used, -(-len(used) // 256) or 1):
            counts = pa.array([slices[s].astype("u1").tobytes() for s in some], pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(some, pa.int32()), counts], ["slice", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for s, counts in zip(batch.column("slice").to_pylist(), batch.column("counts").to_pylist(), strict=True):
                more = np.frombuffer(counts, "u1").astype("u2")
                sums[s] = np.minimum(sums[s] + more, least) if s in sums else more
        bits = [np.packbits(x >= least).tobytes() for x in sums.values()]
        yield pa.RecordBatch.from_arrays([pa.array(sums, pa.int32()), pa.array(bits, pa.binary())], ["slice", "bits"])

    parts = docs.mapInArrow(count, "slice int, counts binary").repartition("slice").mapInArrow(add, "slice int, bits binary")
    bits = np.zeros((counters // SLICE, SLICE // 8), "u1")
    for row in parts.toLocalIterator():  # MOST_COUNTERS bits at most
        bits[row["slice"]] = np.frombuffer(row["bits"], "u1")
    return bits.ravel()


def phrase_counts(docs: DataFrame, least: int) -> DataFrame:
    """(lang, size, phrase, f) of all phrases that occur at least `least` times; size 0 holds the number of all words."""
    docs = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    counters = min(MOST_COUNTERS, max(1 << 16, 1 << (size // BYTES_A_COUNTER).bit_length()))
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_phrases(docs, counters, min(least, 255)))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = _Words(batch)
            length = np.ones(len(words.code), "i8")
            for at, _ in words.phrases(counters, frequent.value):
                length[at] += 1
            # Windows of one word are summed up here.
            single, first = length == 1, np.flatnonzero(length > 1)
            alone, n = np.unique(words.lang[single].astype("i8") << 32 | words.code[single], return_counts=True)
            columns = [np.r_[alone & 0xFFFFFFFF, words.code[first]]]
            for k in range(1, LONGEST):
                later = words.code[np.minimum(first + k, len(length) - 1)]
                columns.append(np.r_[np.full(len(alone), len(words.known)), np.where(length[first] > k, later, len(words.known))])
            known = pa.concat_arrays([words.known, pa.array([""])])
            lang = words.langs.take(pa.array(np.r_[alone >> 32, words.lang[first]]))
            yield pa.RecordBatch.from_arrays(
                [lang, *(known.take(pa.array(c)) for c in columns), pa.array(np.r_[n, np.ones(len(first), "i8")])],
                ["lang", *WORDS, "n"])

    found = docs.mapInArrow(windows, f"lang string, {', '.join(f'{w} string' for w in WORDS)}, n bigint")
    longest = found.groupBy("lang", *WORDS).agg(F.sum("n").alias("n"))
    rolled = longest.rollup("lang", *WORDS).agg(F.sum("n").alias("f"))
    # A beginning that ends with an empty word repeats a shorter one.
    whole = F.col("lang").isNotNull() & ~F.exists(F.array(*WORDS), lambda w: w.isNotNull() & (w == ""))
    length = F.size(F.array_compact(F.array(*WORDS))).alias("size")
    return rolled.filter(whole & ((F.col("f") >= least) | F.col("w1").isNull())).select(
        "lang", length, F.concat_ws(" ", *WORDS).alias("phrase"), "f")


def collocations(docs: DataFrame, least: int = 100, top: int = 2000) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): each language's phrases of 2 to 5 words that hold together best.

    Texts are lower-cased (A to Z) and cut at .,;:!? and line ends; words stand between spaces and tabs. A phrase that
    occurs a >= `least` times is cut in two parts where they explain it best: with l and r occurrences of the parts and n
    words in the language, the score is the lowest floor(1000 * a * n / (l * r)), the first such cut counting. Phrases that
    never occur outside one longer phrase are dropped. The first `top` are ranked by score, a and phrase.

    NULL texts hold no words, and documents without a language count as "und". Repeated rows count as often
    as they are there. Other columns are ignored; an empty table gives no phrases.
    """
    counts = stored(phrase_counts(docs, least), "phrase-counts")
    total = counts.filter("size = 0").select("lang", F.col("f").alias("n"))
    parts = counts.filter("size > 0")
    phrases = parts.filter("size > 1").select("lang", "size", "phrase", F.col("f").alias("a"))
    # Only a phrase one word longer need be looked at: what lies between two equal counts has the same count.
    longer = phrases.filter("size > 2").select("lang", "a", F.explode(F.array(
        F.expr("substring(phrase, locate(' ', phrase) + 1)"), F.expr("substring_index(phrase, ' ', size - 1)"))).alias("phrase"))
    covered = longer.groupBy("lang", "phrase").agg(F.max("a").alias("within"))
    own = phrases.join(covered, ["lang", "phrase"], "left").filter("within is null or within < a").drop("within")
    cut = own.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")).withColumn(
        "head", F.expr("substring_index(phrase, ' ', k)")).withColumn("tail", F.expr("substring(phrase, length(head) + 2)"))
    scored = (
        cut.join(parts.select("lang", F.col("phrase").alias("head"), F.col("f").alias("l")), ["lang", "head"])
        .join(parts.select("lang", F.col("phrase").alias("tail"), F.col("f").alias("r")), ["lang", "tail"])
        .join(total, "lang")
        .withColumn("score", F.expr("1000 * cast(a as decimal(38, 0)) * n div (cast(l as decimal(38, 0)) * r)"))
    )
    lowest = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("x"))
    ranked = top_per_group(lowest.select("lang", "phrase", "a", "x.l", "x.r", "n", "x.score"), ["lang"],
                           [F.desc("score"), F.desc("a"), F.asc("phrase")], top, "rank")
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
