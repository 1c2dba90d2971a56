"""Quality rules for documents.

Plain rules count words, symbols, repeated lines and repeated passages. On top,
hashed n-grams compare two multinomials, one of all trusted texts and one of the
whole corpus: the mean log-likelihood ratio of a text's n-grams says how much
more it resembles the trusted texts, and a fixed threshold decides on every
document. Only built-in functions are used.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rcmspark.llm.text import WORD

#: Table size of the hashed n-grams.
BUCKETS = 10_000
#: Mean log-likelihood ratio per n-gram below which a document fails.
LEAST_RATIO = -0.3
WINDOW = 5
#: Runs of letters and digits, and runs of other signs.
TOKEN = r"[\p{L}\p{N}]+|[^\p{L}\p{N}\s]+"


def _text(docs: DataFrame) -> Column:
    return F.coalesce(docs["text"], F.lit(""))


def with_base_rules(docs: DataFrame) -> DataFrame:
    """Add ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed`` to ``doc_id, text``."""
    text = _text(docs)
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD))
    out = docs.select("doc_id", text.alias("text"), F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("words"), lines.alias("lines"))
    out = out.select(
        "doc_id",
        "text",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
    )
    rest = ", ".join(f"get(hashes, i + {k})" for k in range(1, WINDOW))
    out = out.withColumn("windows", F.expr(f"transform(slice(hashes, 1, greatest(cast(n_words as int) - {WINDOW - 1}, 0)), (h, i) -> xxhash64(h, {rest}))"))
    # Few texts repeat a window; only theirs are sorted to find where.
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    out = out.withColumn("sorted", F.when(repeats, F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    again = F.expr("filter(sorted, (x, j) -> x.h = get(sorted, j - 1).h or x.h = get(sorted, j + 1).h)")
    places = F.sort_array(F.transform(again, lambda x: x["i"]))
    count = F.aggregate(
        places,
        F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda s, i: F.struct((i + WINDOW).alias("end"), (s["n"] + i + WINDOW - F.greatest(i, s["end"])).alias("n")),
    )["n"]
    out = out.withColumn("n_repeat_words", F.coalesce(count, F.lit(0)).cast("long"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return out.withColumn("base_failed", failed).drop("hashes", "windows", "sorted")


def token_buckets(text: Column) -> Column:
    """The bucket of each token of a text, in two bytes each."""
    return F.transform(F.regexp_extract_all(text, F.lit(TOKEN), F.lit(0)), lambda t: F.pmod(F.xxhash64(t), F.lit(BUCKETS)).cast("smallint"))


def _pair_bucket(tokens: Column, b: Column, i: Column) -> Column:
    """Bucket of the pair that the token at place ``i``, of bucket ``b``, forms with the next one."""
    return F.pmod(F.xxhash64(b, F.get(tokens, i + 1)), F.lit(BUCKETS)).cast("smallint")


def likelihood_ratios(docs: DataFrame, trusted: DataFrame) -> list[float]:
    """For each bucket the log of its share in the ``trusted(doc_id)`` texts over its share in all texts.

    Counts are smoothed by one half per bucket. The texts meet the trusted ids as
    bucket numbers, a fraction of their size, and always by sorting both sides:
    neither has a bound below which it could be sent to all tasks.
    """
    chosen = trusted.where("doc_id is not null").select("doc_id").distinct().withColumn("chosen", F.lit(1))
    marked = docs.select("doc_id", token_buckets(_text(docs)).alias("tokens")).hint("merge").join(chosen, "doc_id", "left")
    pairs = F.transform("tokens", lambda b, i: _pair_bucket(F.col("tokens"), b, i))
    grams = marked.select(F.coalesce("chosen", F.lit(0)).alias("chosen"), F.explode(F.concat("tokens", pairs)).alias("bucket"))
    counts = {r["bucket"]: (r["target"], r["raw"]) for r in grams.groupBy("bucket").agg(F.sum("chosen").alias("target"), F.count("*").alias("raw")).collect()}
    target, raw = (sum(c[k] for c in counts.values()) + BUCKETS / 2 for k in (0, 1))
    if target == BUCKETS / 2:
        return [0.0] * BUCKETS
    each = [counts.get(b, (0, 0)) for b in range(BUCKETS)]
    return [math.log((t + 0.5) / target) - math.log((r + 0.5) / raw) for t, r in each]


def quality_verdicts(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """The base rules' counts, ``base_failed``, ``ratio`` and ``kept`` per input row.

    Null and empty texts have no words and fail. Without trusted texts every
    ratio is 0 and only the base rules decide. Other columns are ignored.
    """
    weights = F.from_json(F.lit(json.dumps([round(x, 6) for x in likelihood_ratios(docs, trusted)])), "array<double>")
    rated = with_base_rules(docs.select("doc_id", "text")).withColumn("tokens", token_buckets(F.col("text")))

    def both(b: Column, i: Column) -> Column:
        return F.get(weights, b.cast("int")) + F.get(weights, _pair_bucket(F.col("tokens"), b, i).cast("int"))

    total = F.aggregate(F.transform("tokens", both), F.lit(0.0), lambda s, x: s + x)
    rated = rated.withColumn("ratio", total / F.greatest(2 * F.size("tokens"), F.lit(1)))
    return rated.withColumn("kept", ~F.col("base_failed") & (F.col("ratio") >= LEAST_RATIO)).drop("text", "tokens")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document, trusting those labelled as good."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "labels"))
    return quality_verdicts(docs, labels.where("quality = 1 and toxic = 0"))
