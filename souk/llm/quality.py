"""Quality rules on whole texts, and verdicts on the hosts that the texts come from.

Everything is a column expression. Each text is measured within its row, so long texts and
hot hosts need no shuffle. Failures are added up by host; a host's failure rate is drawn
towards the rate of all hosts, the more so the fewer documents it has. The further it stays
above that rate, the narrower are the limits for the host's texts, and a host whose rate is
above a limit takes all of its documents with it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souk.session import stored

SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 5
LEAST_WORDS = 10
MOST_REPEATED = 20  # percent of the words
MOST_SYMBOLS = 10  # for every hundred words
#: A host is refused if its failure rate, after shrinking, is above this.
WORST_RATE = 0.5
#: The prior counts as at least so many documents, so that a few bad ones don't condemn a small host.
LEAST_PRIOR = 10.0
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of a value that is computed once for each row, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def _repeated_words(words: Column) -> Column:
    """Words covered by windows of WINDOW words that occur twice or more."""
    # Words are hashed one by one, then windows of hashes: 64 bits tell the windows of one text apart.
    hashed = F.transform(words, lambda w: F.xxhash64(w))

    def windows(h: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(h) - WINDOW),
                           lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(WINDOW)]))

    def covered(w: Column) -> Column:
        ordered = F.array_sort(F.transform(w, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        twice = _let(ordered, lambda s: F.filter(
            s, lambda x, j: (F.get(s, j - 1)["h"] == x["h"]) | (F.get(s, j + 1)["h"] == x["h"])))
        starts = F.array_sort(F.transform(twice, lambda x: x["i"]))
        zero = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("n"))
        return F.aggregate(
            starts, zero,
            lambda a, x: F.struct(x.alias("last"), (a["n"] + F.least(x - a["last"], F.lit(WINDOW))).alias("n")),
            lambda a: a["n"])

    counted = _let(hashed, lambda h: _let(windows(h), lambda w: F.when(
        F.size(F.array_distinct(w)) == F.size(w), F.lit(0)).otherwise(covered(w))))
    return F.when(F.size(words) < WINDOW + 1, F.lit(0)).otherwise(counted)


def measures(text: Column) -> Column:
    """Struct of the MEASURES of a text; NULL counts as empty.

    n_words: runs of anything but ASCII white space; word_chars: their code points; n_symbols:
    characters of SYMBOLS; n_dup_lines: lines with a word that equal an earlier line;
    n_repeat_words: words in windows of five that occur twice or more.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return _let(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(_without(text, SPACE)).cast("long").alias("word_chars"),
        (F.length(text) - F.length(_without(text, SYMBOLS))).cast("long").alias("n_symbols"),
        _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        _repeated_words(w).cast("long").alias("n_repeat_words"),
    ))


def base_failed() -> Column:
    return (F.col("n_words") < LEAST_WORDS) | (F.col("n_repeat_words") * 100 > F.col("n_words") * MOST_REPEATED)


def failed(strictness: Column | float = 1.0) -> Column:
    """The base rules, or more symbols than prose has. Repeated lines are no failure: good texts have them as often as bad ones.

    Limits are divided by `strictness`, 1 or more.
    """
    symbols = F.col("n_symbols") * 100 * strictness > F.col("n_words") * MOST_SYMBOLS
    return F.col("base_failed") | symbols | (F.col("n_repeat_words") * 100 * strictness > F.col("n_words") * MOST_REPEATED)


def worse_hosts(judged: DataFrame, host: str, failure: str | Column = "base_failed") -> DataFrame:
    """Hosts above the mean failure rate: their shrunk rate, and how many times the mean it is (`strictness`).
    `judged` has the host and what `failure` reads.

    The prior is the beta distribution with the mean and variance of the hosts' own rates.
    Rows without a host count for none.
    """
    hosts = judged.filter(F.col(host).isNotNull()).groupBy(host).agg(
        F.count(F.lit(1)).alias("documents"), F.count_if(failure).alias("failures"))
    rate = F.col("failures") / F.col("documents")
    prior = hosts.agg(F.avg(rate).alias("mean"), F.var_pop(rate).alias("variance")).select(
        "mean",
        # Equal rates tell nothing about their spread: the prior then weighs as much as a large host.
        F.when(F.col("variance") > 0, F.greatest(F.col("mean") * (1 - F.col("mean")) / F.col("variance") - 1, F.lit(LEAST_PRIOR)))
        .otherwise(F.lit(1000.0)).alias("weight"))
    shrunk = (F.col("failures") + F.col("mean") * F.col("weight")) / (F.col("documents") + F.col("weight"))
    return hosts.join(F.broadcast(prior)).select(
        host, shrunk.alias("host_failure_rate"), F.try_divide(shrunk, "mean").alias("strictness")).filter("strictness > 1")


def judge(docs: DataFrame, host: str = "source", text: str = "text", keep_text: bool = False,
          worst_rate: float = WORST_RATE) -> DataFrame:
    """Columns of `docs` (the text only if asked for) with MEASURES, base_failed and kept.

    Kept are texts within the limits for their host, from hosts with a failure rate of at most `worst_rate`. Columns of
    those names are replaced. One row for each row of `docs`.
    """
    measured = docs.drop(*MEASURES, "base_failed", "kept").withColumn("_measures", measures(F.col(text)))
    measured = measured.select("*", "_measures.*").drop("_measures", *([] if keep_text else [text]))
    judged = stored(measured.withColumn("base_failed", base_failed()), "measured-documents")
    hosts = stored(worse_hosts(judged, host, failed()).withColumnRenamed(host, "_host"), "worse-hosts")
    refused = F.coalesce(F.col("host_failure_rate") > worst_rate, F.lit(False))
    return judged.join(hosts, judged[host] == hosts["_host"], "left").withColumn(
        "kept", ~failed(F.coalesce("strictness", F.lit(1.0))) & ~refused).select(*judged.columns, "kept")
