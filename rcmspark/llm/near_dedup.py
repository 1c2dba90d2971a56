"""Near-duplicate documents by MinHash with tensored banding.

Each text gets 16 small collections of two minhashes. A table key combines two
collections, so 32 minhashes serve 120 tables of four minhashes each, where
separate bands would need 480. Two texts of similarity 0.75 share no table with
a probability of about 4 in 100,000. Every link is confirmed on the full sets.

Members of a bucket are first compared with one hub, not with each other; linked
texts become one component, and only buckets that still hold several components
are looked at again. Small ones compare all pairs of different components. The
texts of larger ones are joined on their rarest shingles: two similar texts must
share one of these, while texts of one family that are not similar enough differ
in just these. No link among them is missed, and few other pairs are made.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rcmspark.llm import text as T
from rcmspark.operators.components import components
from rcmspark.sources.sinks import materialize

WORDS = 5
COLLECTIONS = 16
#: Members up to which a bucket compares all pairs by their minhashes.
FEW = 12
#: Counters that tell rare shingles from frequent ones. Shingles that share one only cost time.
SLOTS = 1 << 20
#: Shingles that a task orders at a time.
ORDERED = 1 << 20
#: Of a pair's 32 minhashes so many must agree before its full sets are read; a link of similarity 0.75 fails with a probability of 3 in 10,000.
AGREE = 15
LIKELY = (
    "h.component <> component and 100 * least(n, h.n) >= 75 * greatest(n, h.n) "
    f"and size(filter(zip_with(low, h.low, (x, y) -> x = y), same -> same)) >= {AGREE}"
)
SIMILAR = "100 * common >= 75 * (n_a + n_b - common)"

MEMBER = "struct(id, n, low, component)"

_rng = np.random.default_rng(11)
_FLIP = _rng.integers(0, 2**63, 2 * COLLECTIONS).astype(np.uint64)
_ODD = _rng.integers(0, 2**63, 2 * COLLECTIONS).astype(np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of all texts of a batch end to end, and the size of each text's set.

    A shingle is five consecutive words with A-Z in lower case; a text of fewer
    words is one shingle, and one without words has none.
    """
    data, offsets = T.buffers(batch["text"])
    starts, ends, words = T.word_spans(data, offsets)
    hashes = T.word_hashes(data, starts, ends, lower=True)
    windows = T.window_hashes(hashes, WORDS)
    sets = []
    for a, b in zip(words[:-1], words[1:]):
        if b - a >= WORDS:
            sets.append(np.unique(windows[a : b - WORDS + 1]))
        else:
            sets.append(T.window_hashes(hashes[a:b], b - a, 1) if b > a else hashes[:0])
    return np.concatenate(sets), np.array([len(s) for s in sets], np.int64)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in T.pieces(whole):
            values, sizes = shingle_sets(batch)
            full = np.flatnonzero(sizes)
            at = np.concatenate([[0], np.cumsum(sizes[full])[:-1]]).astype(np.int64) if len(full) else full
            keys = np.zeros((len(full), COLLECTIONS), np.uint64)
            prints = np.zeros((batch.num_rows, 2), np.uint64)
            low = np.zeros((len(full), 2 * COLLECTIONS), np.int8)
            if len(full):
                for k in range(COLLECTIONS):
                    one, two = (np.minimum.reduceat((values ^ _FLIP[i]) * _ODD[i], at) for i in (2 * k, 2 * k + 1))
                    low[:, 2 * k], low[:, 2 * k + 1] = (T.mix(x).astype(np.uint8).view(np.int8) for x in (one, two))
                    keys[:, k] = T.mix(one + T.mix(two + np.uint64(k)))
                prints[full, 0] = np.add.reduceat(values, at)
                prints[full, 1] = np.add.reduceat(T.mix(values), at)
            each = np.zeros(batch.num_rows + 1, np.int32)
            each[1:] = np.cumsum(np.where(sizes > 0, COLLECTIONS, 0))
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    pa.array(sizes),
                    pa.array(prints[:, 0].view(np.int64)),
                    pa.array(prints[:, 1].view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(each), pa.array(keys.reshape(-1).view(np.int64))),
                    pa.ListArray.from_arrays(pa.array(2 * each), pa.array(low.reshape(-1))),
                ],
                names=["doc_id", "n_shingles", "print_a", "print_b", "keys", "low"],
            )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in T.pieces(whole):
            values, sizes = shingle_sets(batch)
            at = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.ListArray.from_arrays(pa.array(at), pa.array(values.view(np.int64)))], names=["id", "shingles"])


def _links(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``u, v``: the components of the candidate pairs whose full shingle sets are similar enough."""
    a = sets.select(F.col("id").alias("id_a"), F.col("shingles").alias("a"))
    b = sets.select(F.col("id").alias("id_b"), F.col("shingles").alias("b"))
    sized = pairs.join(a, "id_a").join(b, "id_b").withColumns({"n_a": F.size("a"), "n_b": F.size("b")})
    return sized.withColumn("common", F.size(F.array_intersect("a", "b"))).where(SIMILAR).select("u", "v")


def _relabel(rows: DataFrame, column: str, moved: DataFrame) -> DataFrame:
    """``rows`` with the component in ``column`` replaced by the one it has become part of."""
    moved = moved.select(F.col("id").alias(column), F.col("component").alias("__lower"))
    return rows.join(moved, column, "left").withColumn(column, F.coalesce("__lower", column)).select(*rows.columns)


def _rarest(texts: DataFrame) -> DataFrame:
    """``shingle, place, id, n, component``: the rarest quarter of each text's shingles, from the rarest on, for ``texts(id, component, shingles)``.

    Places follow one order of all shingles.
    """
    slots = texts.select(F.explode("shingles").alias("shingle")).groupBy(F.expr(f"shingle & {SLOTS - 1}").alias("slot")).count().toArrow()
    counts = np.zeros(SLOTS, np.int64)
    counts[slots["slot"].to_numpy()] = slots["count"].to_numpy()
    sent = texts.sparkSession.sparkContext.broadcast(counts)

    def order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = sent.value
        for batch in batches:
            ends = np.cumsum(batch["n"].to_numpy())
            at = 0
            while at < batch.num_rows:
                stop = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + ORDERED, "right")))
                part = batch.slice(at, stop - at)
                at = stop
                n, values = part["n"].to_numpy(), part["shingles"].flatten().to_numpy()
                row = np.repeat(np.arange(len(n)), n)
                sort = np.lexsort((values, counts[values & (SLOTS - 1)], row))
                place = np.arange(len(values)) - np.repeat(np.cumsum(n) - n, n)
                # Similar texts share three quarters of the larger one at least, so one of these.
                first = np.flatnonzero(place <= n[row] - (3 * n[row] + 3) // 4)
                rows = pa.array(row[first])
                columns = [pa.array(values[sort[first]]), pa.array(place[first].astype(np.int32)), *(part[c].take(rows) for c in ("id", "n", "component"))]
                yield pa.RecordBatch.from_arrays(columns, names=["shingle", "place", "id", "n", "component"])

    sized = texts.select("id", F.size("shingles").alias("n"), "component", "shingles")
    return sized.mapInArrow(order, "shingle long, place int, id long, n int, component long")


def _close(texts: DataFrame) -> DataFrame:
    """Pairs like those of ``_candidates``, with every link between different components of ``texts(id, component, shingles)``.

    The first shingle that two texts share leaves at most the rest of either
    text in common, which must be enough for a link.
    """
    rarest = _rarest(texts)
    enough = "a.component <> b.component and a.id < b.id and 7 * least(a.n - a.place, b.n - b.place) >= 3 * (a.n + b.n)"
    met = rarest.alias("a").join(rarest.alias("b"), F.expr(f"a.shingle = b.shingle and {enough}"))
    return met.select(F.col("a.id").alias("id_a"), F.col("b.id").alias("id_b"), F.col("a.component").alias("u"), F.col("b.component").alias("v")).distinct()


def _candidates(members: DataFrame, hubs: DataFrame) -> DataFrame:
    """Pairs ``id_a, id_b`` of a member and a hub of another component, ``u, v``, whose sizes and minhashes allow a link."""
    met = members.join(hubs, "bucket").select("id", "component", F.explode(F.expr(f"filter(hubs, h -> {LIKELY})")).alias("h"))
    ordered = F.col("id") < F.col("h.id")
    one, other = F.struct("id", "component"), F.struct("h.id", "h.component")
    pair = met.select(F.when(ordered, one).otherwise(other).alias("a"), F.when(ordered, other).otherwise(one).alias("b"))
    return pair.select(F.col("a.id").alias("id_a"), F.col("b.id").alias("id_b"), F.col("a.component").alias("u"), F.col("b.component").alias("v")).distinct()


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """One row per input row: ``doc_id, n_shingles, component_id, kept``.

    Documents are linked when their sets of five-word shingles have a
    similarity of at least 0.75; ``component_id`` is the smallest id that links
    reach. Null and empty texts have no shingles and are linked with nothing.
    Rows that share an id count as one vertex, a null id as none: it keeps a
    null ``component_id`` and is kept. Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = materialize(texts.mapInArrow(_sign, "doc_id long, n_shingles long, print_a long, print_b long, keys array<long>, low array<tinyint>"))
    solid = signed.where("n_shingles > 0 and doc_id is not null")
    # Equal sets are one text from here on.
    equal = ["n_shingles", "print_a", "print_b"]
    heads = solid.groupBy(*equal).agg(F.min(F.struct("doc_id", "keys", "low")).alias("head")).select(*equal, F.col("head.doc_id").alias("id"), "head.keys", "head.low")
    heads = materialize(heads)
    keys = heads.select("id", F.col("n_shingles").alias("n"), F.explode("keys").alias("key"))
    shared = keys.join(keys.groupBy("key").count().where("count > 1").select("key"), "key")
    pairs = F.expr("flatten(transform(keys, (x, i) -> transform(slice(keys, i + 2, size(keys)), y -> xxhash64(x, y))))")
    members = shared.groupBy("id", "n").agg(F.sort_array(F.collect_list("key")).alias("keys")).where("size(keys) > 1").join(heads.select("id", "low"), "id").select("id", "n", "low", F.explode(pairs).alias("bucket"))
    members = members.withColumn("component", F.col("id"))
    several = members.groupBy("bucket").count().where("count > 1").select("bucket")
    members = materialize(members.join(several, "bucket"))
    wanted = members.select(F.col("id").alias("doc_id")).distinct()
    sets = materialize(texts.join(wanted, "doc_id", "left_semi").mapInArrow(_sets, "id long, shingles array<long>"))

    first = components(_links(_candidates(members, members.groupBy("bucket").agg(F.array(F.min(F.expr(MEMBER))).alias("hubs"))), sets))
    members = materialize(_relabel(members, "component", first))
    mixed = members.groupBy("bucket").agg(F.count("*").alias("size"), F.min("component").alias("a"), F.max("component").alias("b")).where("a < b")
    few, many = (members.join(mixed.where(size).select("bucket"), "bucket") for size in (F.col("size") <= FEW, F.col("size") > FEW))
    pairs = _candidates(few, few.groupBy("bucket").agg(F.collect_list(F.expr(MEMBER)).alias("hubs")))
    crowded = many.select("id", "component").distinct().join(sets, "id")
    second = components(_links(pairs.unionByName(_close(crowded)), sets))
    out = solid.join(heads.select(*equal, F.col("id").alias("component_id")), equal).select("doc_id", "component_id")
    for moved in (first, second):
        out = _relabel(out, "component_id", moved)
    least = out.groupBy("doc_id").agg(F.min("component_id").alias("component_id"))
    rows = signed.select("doc_id", "n_shingles").join(least, "doc_id", "left").withColumn("component_id", F.coalesce("component_id", "doc_id"))
    return rows.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """The documents with one of each near-duplicate group, the one of the smallest id, with the columns of ``docs``."""
    gone = near_duplicate_groups(docs).where("not kept").select(F.col("doc_id").alias("__gone")).distinct()
    return docs.join(gone, docs["doc_id"] == gone["__gone"], "left_anti")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the smallest id of its group of near copies."""
    return near_duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
