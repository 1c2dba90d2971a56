"""Toxicity of documents by a small convolutional text classifier.

Words and their first bytes, which inflected words share, are hashed into a
table of embeddings; filters of one to three words run
over the whole text and keep their strongest response. All labelled rows take
part: groups of texts train copies of the model side by side, whose mean starts
the next round. A quarter of the rows is left out of that; counts of their
scores turn scores into probabilities and set the threshold that rejects a
document for each language. The score itself depends on the text alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rcmspark.llm import blocks as B
from rcmspark.llm import text as T
from rcmspark.sources.sinks import materialize

BUCKETS = 1 << 15
WIDTHS = (1, 2, 3)
FILTERS = 4
SIZE = 8
#: Bytes of a word's stem.
STEM = 4
#: A word of fewer training texts than this has no embedding of its own.
LEAST_TEXTS = 8
#: Bytes of text that one group of training texts holds, about.
GROUP = 24 << 20
#: Times that the groups' models are averaged.
ROUNDS = 4
#: Texts that a round trains on at least; fewer texts are repeated.
LEAST_TRAINED = 12800
#: Steps of a logit that scores are counted by.
STEPS = 32

# Punctuation parts words, and A-Z count as lower case.
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[[c for c in range(33, 127) if not chr(c).isalnum()]] = 32
_FOLD[65:91] += 32


@dataclass
class Model:
    embeddings: np.ndarray
    filters: list[np.ndarray]
    biases: list[np.ndarray]
    weights: np.ndarray
    offset: float = 0.0
    scale: float = 1.0
    shift: float = 0.0
    #: Score from which a document is rejected, by language; None holds for all others.
    thresholds: dict[str | None, float] = field(default_factory=lambda: {None: 0.5})


def word_ids(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Table rows of each word and of its stem, for all texts end to end, and the texts' offsets in words."""
    data, offsets = T.buffers(column)
    data = _FOLD[data]
    starts, ends, words = T.word_spans(data, offsets)
    both = T.word_hashes(data, starts, ends), T.mix(T.word_hashes(data, starts, np.minimum(ends, starts + STEM)))
    return np.stack([(h % np.uint64(BUCKETS - 1)).astype(np.int32) + 1 for h in both], 1), words


def responses(model: Model, ids: np.ndarray, offsets: np.ndarray, where: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
    """Strongest response of each filter in each text and, if asked, the table rows under it."""
    blank = max(WIDTHS) - 1
    table = np.concatenate([model.embeddings @ f for filters in model.filters for f in filters], 1)
    best = np.zeros((len(offsets) - 1, len(WIDTHS) * FILTERS), np.float32)
    near = np.zeros((*best.shape, max(WIDTHS), 2), np.int32) if where else None
    # Text by text, the work arrays stay in the processor's cache.
    for row, (a, b) in enumerate(zip(offsets[:-1], offsets[1:])):
        n = max(1, b - a)
        wide = np.zeros((n + blank, 2), np.int32)
        wide[: b - a] = ids[a:b]
        each = table.take(wide[:, 0], 0) + table.take(wide[:, 1], 0)
        column = 0
        for k, width in enumerate(WIDTHS):
            cols = slice(k * FILTERS, (k + 1) * FILTERS)
            out = each[:n, column : column + FILTERS]
            for j in range(1, width):
                out = out + each[j : n + j, column + j * FILTERS : column + (j + 1) * FILTERS]
            column += width * FILTERS
            best[row, cols] = out.max(0)
            if where:
                near[row, cols] = wide[out.argmax(0)[:, None] + np.arange(max(WIDTHS))]
    return best, near


def logits(model: Model, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    best, _ = responses(model, ids, offsets)
    return np.maximum(best + np.concatenate(model.biases), 0) @ model.weights + model.offset


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def new_model(seed: int = 5) -> Model:
    rng = np.random.default_rng(seed)
    return Model(
        rng.normal(0, 0.05, (BUCKETS, SIZE)).astype(np.float32),
        [rng.normal(0, 0.3, (w, SIZE, FILTERS)).astype(np.float32) for w in WIDTHS],
        [np.zeros(FILTERS, np.float32) for _ in WIDTHS],
        rng.normal(0, 0.3, len(WIDTHS) * FILTERS).astype(np.float32),
    )


def values(model: Model) -> np.ndarray:
    """All trained numbers of the model, end to end."""
    parts = [model.embeddings, *model.filters, *model.biases, model.weights, np.float32([model.offset])]
    return np.concatenate([p.ravel() for p in parts])


def with_values(model: Model, new: np.ndarray) -> Model:
    parts = [model.embeddings, *model.filters, *model.biases, model.weights]
    cuts = np.split(new.astype(np.float32), np.cumsum([p.size for p in parts]))
    table, *rest, weights = [c.reshape(p.shape) for c, p in zip(cuts, parts)]
    return replace(model, embeddings=table, filters=rest[: len(WIDTHS)], biases=rest[len(WIDTHS) :], weights=weights, offset=float(cuts[-1][0]))


def fit(model: Model, known: np.ndarray, ids: list[np.ndarray], toxic: np.ndarray, share: float, passes: int, seed: int) -> Model:
    """Train the model's filters and embeddings with Adam, in place, for ``passes`` passes over the texts.

    Toxic texts, a ``share`` of all, weigh about as much as the others together.
    """
    rng = np.random.default_rng(seed)
    weight = np.where(toxic > 0, min(0.5 / share, 10), 0.5 / (1 - share))
    ids = [np.where(known[x], x, 0).astype(np.int32) for x in ids]
    params = [model.embeddings, *model.filters, *model.biases, model.weights]
    state = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    step = 0
    for _ in range(passes):
        order = rng.permutation(len(ids))
        for a in range(0, len(order), 128):
            rows = order[a : a + 128]
            sizes = np.array([len(ids[i]) for i in rows])
            offsets = np.concatenate([[0], np.cumsum(sizes)])
            best, near = responses(model, np.concatenate([ids[i] for i in rows]), offsets, where=True)
            active = best + np.concatenate(model.biases)
            hidden = np.maximum(active, 0)
            slope = ((sigmoid(hidden @ model.weights + model.offset) - toxic[rows]) * weight[rows] / len(rows)).astype(np.float32)
            back = slope[:, None] * model.weights * (active > 0)
            grads = [np.zeros_like(p) for p in params]
            for k, width in enumerate(WIDTHS):
                cols = slice(k * FILTERS, (k + 1) * FILTERS)
                for j in range(width):
                    for part in (near[:, cols, j, 0], near[:, cols, j, 1]):
                        grads[1 + k][j] += np.einsum("nf,nfd->df", back[:, cols], model.embeddings[part])
                        np.add.at(grads[0], part, back[:, cols, None] * model.filters[k][j].T)
                grads[1 + len(WIDTHS) + k][:] = back[:, cols].sum(0)
            grads[0][~known] = 0
            grads[-1][:] = slope @ hidden + 1e-3 * model.weights
            model.offset -= 0.05 * float(slope.sum())
            step += 1
            for p, g, (m, v) in zip(params, grads, state):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                p -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-7)
    return model


def calibrate(model: Model, x: np.ndarray, toxic: np.ndarray, lang: list[str | None], count: np.ndarray) -> None:
    """Turn logits into probabilities and set each language's threshold; ``count`` texts have each logit, label and language."""
    weight = count / count.sum()
    spread = max(float(np.sqrt(weight @ (x - weight @ x) ** 2)), 1e-3)
    z, a, b = x / spread, 1.0, 0.0
    for _ in range(2000):
        slope = weight * (sigmoid(a * z + b) - toxic)
        a, b = a - 0.5 * float(slope @ z + 1e-3 * a), b - 0.5 * float(slope.sum())
    model.scale, model.shift = max(a, 0.0) / spread, b
    score = sigmoid(model.scale * x + model.shift)
    grid = np.linspace(0.1, 0.9, 33)

    def best(rows: np.ndarray) -> float:
        """The threshold of the best F1; of equal ones the middle."""
        s, y, w = score[rows], toxic[rows], count[rows]
        f1 = np.array([2 * (w * y * (s >= t)).sum() / max((w * y).sum() + (w * (s >= t)).sum(), 1e-9) for t in grid])
        return float(np.median(grid[f1 >= f1.max() - 1e-9]))

    model.thresholds = {None: best(np.arange(len(x)))}
    for name in sorted({n for n in lang if n is not None}):
        rows = np.flatnonzero([n == name for n in lang])
        if min(toxic[rows] @ count[rows], (1 - toxic[rows]) @ count[rows]) >= 20:
            model.thresholds[name] = best(rows)


def held_out(doc_id: Column) -> Column:
    """Rows that are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def _encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compressed word ids in place of each text."""
    for whole in batches:
        for batch in T.pieces(whole):
            ids, offsets = word_ids(batch["text"])
            ids = ids.astype(np.uint16)
            words = [B.pack(ids[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
            kept = ["doc_id", "checked", "lang", "size"]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), pa.array(words, pa.binary())], names=[*kept, "words"])


def _words(column: pa.Array) -> list[bytes]:
    return [B.unpack(w)[0] for w in column.to_pylist()]


def _ids(words: bytes) -> np.ndarray:
    return np.frombuffer(words, np.uint16).reshape(-1, 2).astype(np.int32)


def _summed(rows: DataFrame, size: int, of_group: Callable[[list[np.ndarray], np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum over the groups of what ``of_group`` makes of a group's texts and labels: ``size`` numbers."""
    cut = 1 << 14

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = sorted((w, t) for b in batches for w, t in zip(_words(b["words"]), b["toxic"].to_pylist()))
        if texts:
            out = of_group([_ids(w) for w, _ in texts], np.array([t for _, t in texts], np.float32)).astype(np.float32)
            parts = [out[a : a + cut].tobytes() for a in range(0, size, cut)]
            yield pa.RecordBatch.from_arrays([pa.array(range(len(parts)), pa.int32()), pa.array(parts, pa.binary())], names=["part", "numbers"])

    def total(table: pa.Table) -> pa.Table:
        numbers = sum(np.frombuffer(x, np.float32).astype(np.float64) for x in sorted(table["numbers"].to_pylist()))
        return pa.table({"part": table["part"][:1], "numbers": pa.array([numbers.tobytes()], pa.binary())})

    kind = "part int, numbers binary"
    got = rows.select("toxic", "words").mapInArrow(each, kind).groupBy("part").applyInArrow(total, kind).toArrow().to_pylist()
    return np.concatenate([np.frombuffer(r["numbers"]) for r in sorted(got, key=lambda r: r["part"])]) if got else np.zeros(size)


def train(docs: DataFrame, labels: DataFrame) -> Model:
    """Fit and calibrate a model on all labelled rows.

    Labels other than 0 and 1, rows without an id and held-out rows are left
    out. Without rows of both classes the model scores every text alike, with
    the share of toxic labels, and rejects nothing.
    """
    sc = docs.sparkSession.sparkContext
    usable = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))).select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic"))
    learned = docs.where(F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    parts = 1 + (learned.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // GROUP
    checked = (F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0).alias("checked")
    texts = learned.select(F.col("doc_id").cast("long").alias("doc_id"), checked, F.col("lang").cast("string").alias("lang"), F.octet_length("text").cast("long").alias("size"), "text")
    # The texts' word ids move once, to where their labels are, and stay in these parts.
    words = texts.mapInArrow(_encoded, "doc_id long, checked boolean, lang string, size long, words binary").repartition(parts, "doc_id")
    rows = materialize(words.join(usable.repartition(parts, "doc_id"), "doc_id").drop("doc_id"))
    n, n_toxic, size = rows.agg(F.count("*"), F.sum("toxic"), F.sum("size")).first()
    model = new_model()
    if not n_toxic or n_toxic == n:
        share = usable.agg(F.avg("toxic")).first()[0] or 0.0
        model.scale, model.shift, model.thresholds = 0.0, float(np.log((share + 1e-6) / (1 - share + 1e-6))), {None: 2.0}
        return model
    # Each group of parts is trained in one task, so its texts fit into the task's memory however many there are.
    seen = rows.where(~F.col("checked")).coalesce(1 + (size or 0) // GROUP)

    def counts(ids: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
        return np.bincount(np.concatenate([np.unique(x) for x in ids]), minlength=BUCKETS)

    known = _summed(seen, BUCKETS, counts) >= LEAST_TEXTS
    known[0] = False
    model.embeddings[~known] = 0
    passes = -(-LEAST_TRAINED // n)
    for k in range(ROUNDS):
        sent = sc.broadcast((model, known))

        def trained(ids: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
            start, known = sent.value
            copy = with_values(start, values(start).copy())
            return np.append(values(fit(copy, known, ids, toxic, n_toxic / n, passes, k)) * len(ids), len(ids))

        total = _summed(seen, len(values(model)) + 1, trained)
        if total[-1]:
            model = with_values(model, total[:-1] / total[-1])
    sent = sc.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [_ids(w) for w in _words(batch["words"])]
            if ids:
                x = logits(sent.value, np.concatenate(ids), np.concatenate([[0], np.cumsum([len(i) for i in ids])]))
                steps = pa.array(np.rint(np.clip(x, -30, 30) * STEPS).astype(np.int32))
                yield pa.RecordBatch.from_arrays([batch["lang"], batch["toxic"], steps], names=["lang", "toxic", "step"])

    marks = rows.where("checked").select("lang", "toxic", "words").mapInArrow(scored, "lang string, toxic int, step int")
    got = marks.groupBy("lang", "toxic", "step").count().orderBy("lang", "toxic", "step").toArrow()
    if len(got):
        x, toxic, count = (got[c].to_numpy().astype(np.float64) for c in ("step", "toxic", "count"))
        calibrate(model, x / STEPS, toxic, got["lang"].to_pylist(), count)
    return model


def toxicity_scores(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id, lang, score, toxic`` per input row: the probability that the text is toxic, and whether it reaches its language's threshold.

    Null and empty texts are scored as texts without words. Other columns are ignored.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sent.value
        for whole in batches:
            for batch in T.pieces(whole):
                values = sigmoid(model.scale * logits(model, *word_ids(batch["text"])) + model.shift).astype(np.float64)
                limits = [model.thresholds.get(n, model.thresholds[None]) for n in batch["lang"].to_pylist()]
                yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["lang"], pa.array(values), pa.array(values >= np.array(limits))], names=["doc_id", "lang", "score", "toxic"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.col("lang").cast("string").alias("lang"))
    return texts.mapInArrow(score, "doc_id long, lang string, score double, toxic boolean")


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the classifier does not reject, with the columns of ``docs``."""
    gone = toxicity_scores(docs, train(docs, labels)).where("toxic").select(F.col("doc_id").alias("__gone")).distinct()
    return docs.join(gone, docs["doc_id"] == gone["__gone"], "left_anti")


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model learned from the labelled ones."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "labels"))
    scores = toxicity_scores(docs, train(docs, labels))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), F.col("toxic").alias("rejected"))
