"""Mix document sources to target weights.

Each source's target is a share of the whole by weight, at most a multiple of
its own size. A source is cut into blocks of about a thousand documents, and its
target is filled with its permuted blocks, the last of them in part. Room that is
left then goes to documents of all later blocks, the largest first, until none
fits. A binary tree splits these
quotas among the output shards: at each node the left half of the shards gets a
multivariate hypergeometric draw of every source's blocks, the right half the
rest. Within a shard documents have random places. Only built-in functions are
used, and a rerun agrees.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rcmspark.llm.text import WORD
from rcmspark.sources.sinks import materialize

WEIGHTS = (3.0, 1.0, 2.0)
#: Size of the mix as a share of all words, and most copies of one document.
SHARE = 1.5
MOST_COPIES = 2
BLOCK_ROWS = 1000
SHARD_LEVELS = 4
#: Takes from ``kinds``, a source's sizes with their counts from the largest on, what fits into ``room``.
TAKE = """
aggregate(
  kinds,
  named_struct('room', room, 'taken', cast(array() as array<struct<size: bigint, quota: bigint>>)),
  (s, k) -> if(s.room < k.size, s, named_struct(
    'room', s.room - k.size * least(k.n, floor(s.room / k.size)),
    'taken', array_append(s.taken, named_struct('size', k.size, 'quota', least(k.n, floor(s.room / k.size))))
  )),
  s -> s.taken
)
"""


def word_count(text: Column) -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most: int = MOST_COPIES) -> DataFrame:
    """``source, source_no, source_size, n_rows, target`` per source.

    Sources in code point order, null last, take the weights in turn. What
    exceeds ``most`` times a source's size is shared among the others by weight.
    """
    each = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_rows"))
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    each = each.withColumn("source_no", number).withColumn("weight", F.array(*map(F.lit, weights))[F.col("source_no") % len(weights)])
    # Filling levels rise together: a source is full once the common level passes its size over its weight.
    filled = Window.orderBy(F.col("source_size") / F.col("weight"), "source_no")
    before, after = filled.rowsBetween(Window.unboundedPreceding, -1), filled.rowsBetween(0, Window.unboundedFollowing)
    left = share * F.sum("source_size").over(Window.partitionBy()) - most * F.coalesce(F.sum("source_size").over(before), F.lit(0))
    each = each.withColumns({"level": left / F.sum("weight").over(after), "turn": F.row_number().over(filled)})
    each = each.withColumn("open", F.col("level") * F.col("weight") <= most * F.col("source_size"))
    common = F.min(F.when(F.col("open"), F.struct("turn", "level"))).over(Window.partitionBy())["level"]
    target = F.least(F.coalesce(common * F.col("weight"), F.lit(float("inf"))), most * F.col("source_size").cast("double"))
    return each.select("source", "source_no", "source_size", "n_rows", target.alias("target"))


def split_among_shards(draws: DataFrame, levels: int = SHARD_LEVELS) -> DataFrame:
    """Give each row of ``draws(source_no, block, copy)`` one of 2**levels ``shard`` numbers.

    At every node of the tree a random half of its draws goes left, which is a
    multivariate hypergeometric split of the sources' quotas there.
    """
    nodes = draws.withColumn("shard", F.lit(0))
    for level in range(levels):
        order = Window.partitionBy("shard").orderBy(F.xxhash64("source_no", "block", "copy", F.lit(level)), "source_no", "block", "copy")
        right = F.row_number().over(order) * 2 > F.count("*").over(Window.partitionBy("shard"))
        nodes = nodes.select("source_no", "block", "copy", (F.col("shard") * 2 + right.cast("int")).alias("shard"))
    return nodes


def mix_sources(docs: DataFrame, levels: int = SHARD_LEVELS) -> DataFrame:
    """One row per input row: ``doc_id, size, source_size, target, copies, shards, place``.

    ``copies`` is how often the mix holds the document, ``shards`` names the
    shard of each copy and ``place`` orders documents within a shard. Null and
    empty texts have no words and are never taken; a null source is a source.
    Rows that share an id are separate documents. Other columns are ignored.
    """
    sizes = materialize(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"), word_count(F.col("text")).alias("size")))
    targets = source_targets(sizes)
    targets = materialize(targets.withColumn("n_blocks", F.ceil(F.col("n_rows") / BLOCK_ROWS)))
    block = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.col("n_blocks"))
    rows = sizes.join(targets, sizes["source"].eqNullSafe(targets["source"])).select("doc_id", "size", "source_no", "source_size", "target", block.alias("block"))

    # Permuted blocks of a source fill its target, whole copies of the source first.
    blocks = rows.groupBy("source_no", "source_size", "target", "block").agg(F.sum("size").alias("words"))
    permuted = Window.partitionBy("source_no").orderBy(F.xxhash64("source_no", "block"), "block")
    blocks = blocks.withColumn("before", F.sum("words").over(permuted) - F.col("words"))
    whole = F.floor(F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0))
    blocks = blocks.withColumn("whole", whole).withColumn("left", F.col("target") - F.col("whole") * F.col("source_size") - F.col("before"))
    blocks = materialize(blocks.withColumns({"closed": F.col("left") >= F.col("words"), "whole": F.col("whole") + (F.col("left") >= F.col("words")).cast("int"), "left": F.when(F.col("left") < F.col("words"), F.greatest("left", F.lit(0.0))).otherwise(0.0)}))
    # One draw per copy of a block; the tree deals them out to the shards.
    draws = F.col("whole") + (F.col("left") > 0).cast("int")
    copies = blocks.withColumn("draws", draws.cast("int")).where("draws > 0").select("source_no", "block", F.explode(F.expr("sequence(1, draws)")).alias("copy"))
    shards = split_among_shards(copies, levels).groupBy("source_no", "block").agg(F.sort_array(F.collect_list(F.struct("copy", "shard"))).alias("drawn"))
    plan = blocks.select("source_no", "block", "closed", "whole", "left").join(shards, ["source_no", "block"], "left")

    planned = rows.join(plan, ["source_no", "block"]).withColumn("more", F.lit(False))
    filled = _fill_later(_fill_block(planned.where("left > 0")), planned.where("left = 0"))
    copies = F.when(F.col("size") > 0, F.col("whole") + F.col("more").cast("int")).otherwise(0).cast("int")
    out = filled.withColumn("copies", copies)
    # A copy beyond the draws of its block has a random shard of its own.
    own = F.pmod(F.xxhash64("doc_id", F.lit(4)), F.lit(2**levels)).cast("int")
    drawn = F.concat(F.expr("transform(coalesce(drawn, array()), d -> d.shard)"), F.array(own))
    return out.select("doc_id", "size", "source_size", "target", "copies", F.slice(drawn, F.lit(1), F.col("copies")).alias("shards"), F.xxhash64("doc_id", F.lit(2)).alias("place"))


def _fill_block(rows: DataFrame) -> DataFrame:
    """Mark documents of each partly taken block in random order, until one exceeds its room."""
    order = Window.partitionBy("source_no", "block").orderBy(F.xxhash64("doc_id", F.lit(3)), "doc_id", "size")
    return materialize(rows.withColumn("more", F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)) <= F.col("left")))


def _fill_later(begun: DataFrame, others: DataFrame) -> DataFrame:
    """All rows, with documents marked that fit into the room which the ``begun`` blocks leave, until none is left that fits.

    Only counts by size are compared for a whole source; documents are ranked within their block.
    """
    room = begun.groupBy("source_no").agg((F.first("left") - F.sum(F.when(F.col("more"), F.col("size")).otherwise(0))).alias("room"))
    rows = begun.unionByName(others)
    free = rows.where("size > 0 and not closed and not more")
    kinds = free.join(F.broadcast(room), "source_no").where("size <= room").groupBy("source_no", "room", "size").agg(F.count("*").alias("n"))
    kinds = kinds.groupBy("source_no", "room").agg(F.sort_array(F.collect_list(F.struct("size", "n")), asc=False).alias("kinds"))
    quotas = materialize(kinds.select("source_no", F.explode(F.expr(TAKE)).alias("q")).select("source_no", "q.size", "q.quota"))
    # Permuted blocks use up the quota of each size.
    each = free.join(F.broadcast(quotas), ["source_no", "size"]).groupBy("source_no", "size", "quota", "block").agg(F.count("*").alias("n"))
    before = Window.partitionBy("source_no", "size").orderBy(F.xxhash64("source_no", "block"), "block")
    each = each.withColumn("few", F.col("quota") - F.sum("n").over(before) + F.col("n")).where("few > 0").select("source_no", "size", "block", "n", "few")
    marked = rows.join(each, ["source_no", "size", "block"], "left")
    ranked = marked.where("few < n and not more")
    rank = F.row_number().over(Window.partitionBy("source_no", "size", "block").orderBy(F.xxhash64("doc_id", F.lit(3)), "doc_id"))
    ranked = ranked.withColumn("more", rank <= F.col("few"))
    sure = marked.where("few is null or few >= n or more").withColumn("more", F.col("more") | F.col("few").isNotNull())
    return sure.unionByName(ranked).drop("n", "few")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents of the mix, repeated as often as it takes them, with the columns of ``docs``.

    Copies of one shard lie together in slices, in the order of their places, so
    that a reader of any part meets all sources mixed. Rows that share an id are
    repeated alike, by the most that one of them is taken.
    """
    copies = mix_sources(docs).where("copies > 0").groupBy("doc_id").agg(F.max(F.struct("copies", "shards", "place")).alias("__mix")).withColumnRenamed("doc_id", "__taken")
    taken = docs.join(copies, docs["doc_id"].eqNullSafe(copies["__taken"])).select(*[docs[c] for c in docs.columns], F.explode("__mix.shards").alias("__shard"), F.col("__mix.place").alias("__place"))
    dealt = taken.repartition("__shard", F.shiftright("__place", 48)).sortWithinPartitions("__shard", "__place")
    return dealt.select(*docs.columns)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix takes, beside its source's size and target."""
    mixed = mix_sources(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).cast("long").alias("taken"), "shards", "place")
