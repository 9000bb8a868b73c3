"""Toxicity scores from a small recurrent network.

A bidirectional gated recurrent network with attention pooling reads windows of
words. Each word enters as two learned vectors: one of the word itself and one
summed over its character triples, which also know inflected and compound forms. Overlapping windows cover the whole text, and the
document's score is that of its worst window. Training and scoring are NumPy;
Spark deals out the documents.
"""

from __future__ import annotations

from collections.abc import Iterator

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowforest.llm.corpus import fold_of, read_documents
from flowforest.llm.word_arrays import Words, word_pieces
from flowforest.sources.tables import read_table

WINDOW, STRIDE = 64, 56
#: Sizes of the word and character tables with their vectors and of each direction's state.
WORD_SLOTS, WORD_SIZE, CHAR_SLOTS, CHAR_SIZE, STATE = 1 << 15, 6, 1 << 15, 6, 8
#: Bound of the training sample: so many labelled documents of each kind, each with its whole text.
DOCS_PER_LABEL = 1500
EPOCHS, BATCH, RATE = 6, 128, 0.01
WINDOWS_AT_ONCE = 1024
FOLDS, HELD_OUT_FOLD = 5, 0
SLICE_BYTES = 600_000

Parameters = dict[str, np.ndarray]


@dataclass
class Vocabulary:
    """Distinct words: the slot of each, where its character triples end, and the slots of all triples."""

    slots: np.ndarray
    ends: np.ndarray
    triples: np.ndarray

    def take(self, chosen: np.ndarray) -> Vocabulary:
        sizes = np.diff(self.ends, prepend=0)[chosen]
        ends = sizes.cumsum()
        return Vocabulary(self.slots[chosen], ends, self.triples[np.arange(sizes.sum()) + np.repeat(self.ends[chosen] - ends, sizes)])

    def __add__(self, other: Vocabulary) -> Vocabulary:
        ends = np.concatenate([self.ends, other.ends + len(self.triples)])
        return Vocabulary(np.concatenate([self.slots, other.slots]), ends, np.concatenate([self.triples, other.triples]))


def windows_of(words: Words) -> tuple[Vocabulary, np.ndarray, np.ndarray]:
    """Distinct words, windows (rows of their numbers, -1 beyond the text) and each window's text."""
    counts = np.diff(words.ends)
    per_text = np.where(counts > 0, 1 + np.maximum(0, -(-(counts - WINDOW) // STRIDE)), 0)
    owner = np.repeat(np.arange(len(counts)), per_text)
    number = np.arange(len(owner)) - np.repeat(per_text.cumsum() - per_text, per_text)
    places = (words.ends[:-1][owner] + number * STRIDE)[:, None] + np.arange(WINDOW)
    hashes, first, kind = np.unique(words.hashes, return_index=True, return_inverse=True)
    inside = places < words.ends[1:][owner][:, None]
    places = np.where(inside, np.append(kind, -1)[np.minimum(places, len(kind))], -1)
    return Vocabulary((hashes % np.uint64(WORD_SLOTS)).astype(np.int64), *_triples(words, first)), places, owner


def _triples(words: Words, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each chosen word's character triples end, and the slots of all: one for each byte, with its neighbours."""
    starts, sizes = words.starts[chosen], (words.stops - words.starts)[chosen]
    ends = sizes.cumsum()
    at = np.arange(sizes.sum()) + np.repeat(starts - ends + sizes, sizes)
    shown = np.concatenate([[0], words.data, [0]]).astype(np.int32)  # already in lower case
    before, after = shown[at], shown[at + 2]
    before[ends - sizes], after[ends - 1] = 0, 0
    return ends, 1 + (before * 7919 + shown[at + 1] * 263 + after) % (CHAR_SLOTS - 1)


def _pieces(texts: pa.Array) -> Iterator[tuple[int, Vocabulary, np.ndarray, np.ndarray]]:
    """The windows of many or long texts in parts, each with the number of its first text."""
    row = 0
    for part, before, words in word_pieces(pa.RecordBatch.from_arrays([texts], ["text"]), 0, SLICE_BYTES, WINDOW - STRIDE, lower=True):
        row -= before > 0  # goes on with the same text
        yield row, *windows_of(words)
        row += part.num_rows


def _vectors(p: Parameters, known: Vocabulary) -> np.ndarray:
    """The two input vectors of each word, side by side."""
    sums = np.add.reduceat(p["chars"][known.triples], np.concatenate([[0], known.ends[:-1]]), axis=0) if len(known.ends) else p["chars"][:0]
    return np.concatenate([p["words"][known.slots], sums], 1)


def new_parameters(rng: np.random.Generator) -> Parameters:
    size = WORD_SIZE + CHAR_SIZE
    draw = lambda *shape: rng.normal(0, 1 / np.sqrt(shape[0]), shape).astype(np.float32)
    p = {"words": rng.normal(0, 0.1, (WORD_SLOTS, WORD_SIZE)).astype(np.float32), "chars": rng.normal(0, 0.05, (CHAR_SLOTS, CHAR_SIZE)).astype(np.float32)}
    for d in ("f", "b"):
        p |= {f"in_{d}": draw(size, 3 * STATE), f"bias_{d}": np.zeros(3 * STATE, np.float32), f"back_{d}": draw(STATE, 3 * STATE)}
    p["chars"][0] = 0
    return p | {"look": draw(2 * STATE, 1), "out": draw(2 * STATE, 1), "bias": np.zeros(1, np.float32)}


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _read(gates_in: np.ndarray, mask: np.ndarray, back: np.ndarray, steps, keep: list | None = None) -> np.ndarray:
    """States of one direction, (time, window, state). ``keep`` receives what training needs."""
    state = np.zeros((gates_in.shape[1], STATE), np.float32)
    states = np.zeros((*gates_in.shape[:2], STATE), np.float32)
    for t in steps:
        inner = state @ back
        both = _sigmoid(gates_in[t, :, : 2 * STATE] + inner[:, : 2 * STATE])
        update, reset = both[:, :STATE] * mask[t], both[:, STATE:]
        candidate = np.tanh(gates_in[t, :, 2 * STATE :] + reset * inner[:, 2 * STATE :])
        if keep is not None:
            keep.append((t, state, inner[:, 2 * STATE :], both, candidate))
        state = state + update * (candidate - state)
        states[t] = state
    return states


def _pool(p: Parameters, states: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    looks = np.where(mask[:, :, 0] > 0, (states @ p["look"])[:, :, 0], -1e9)
    weights = np.exp(looks - looks.max(0))
    weights /= weights.sum(0)
    pooled = np.einsum("tb,tbs->bs", weights, states)
    return weights, pooled, _sigmoid(pooled @ p["out"] + p["bias"])[:, 0]


def score_windows(p: Parameters, known: Vocabulary, places: np.ndarray) -> np.ndarray:
    """Score of each window. Gate inputs are computed once for each distinct word."""
    out, vectors = np.empty(len(places), np.float32), _vectors(p, known)
    gates = {d: vectors @ p[f"in_{d}"] + p[f"bias_{d}"] for d in "fb"}
    for at in range(0, len(places), WINDOWS_AT_ONCE):
        place = places[at : at + WINDOWS_AT_ONCE].T
        place = place[: int((place >= 0).sum(0).max())]
        mask = (place >= 0).astype(np.float32)[:, :, None]
        place = np.maximum(place, 0)  # the mask hides what lies beyond a text
        ahead = _read(gates["f"][place], mask, p["back_f"], range(len(place)))
        behind = _read(gates["b"][place], mask, p["back_b"], range(len(place) - 1, -1, -1))
        out[at : at + WINDOWS_AT_ONCE] = _pool(p, np.concatenate([ahead, behind], 2), mask)[2]
    return out


def score_texts(p: Parameters, texts: pa.Array) -> np.ndarray:
    """Worst window of each text; 0 for texts without words."""
    scores = np.zeros(len(texts))
    for row, known, places, owner in _pieces(texts):
        np.maximum.at(scores, row + owner, score_windows(p, known, places))
    return scores


def _gradients(p: Parameters, known: Vocabulary, places: np.ndarray, wanted: np.ndarray) -> Parameters:
    """Gradient of the log loss over a batch of windows."""
    place = places.T
    mask = (place >= 0).astype(np.float32)[:, :, None]
    present, number = np.unique(np.maximum(place, 0), return_inverse=True)
    known = known.take(present)
    inputs = _vectors(p, known)[number.reshape(place.shape)]
    kept: dict[str, list] = {"f": [], "b": []}
    steps = {"f": range(len(place)), "b": range(len(place) - 1, -1, -1)}
    states = np.concatenate(
        [_read(inputs @ p[f"in_{d}"] + p[f"bias_{d}"], mask, p[f"back_{d}"], steps[d], kept[d]) for d in "fb"], 2
    )
    weights, pooled, score = _pool(p, states, mask)
    slope = ((score - wanted) / len(wanted)).astype(np.float32)[:, None]
    g = {"out": pooled.T @ slope, "bias": slope.sum(0)}
    to_pooled = slope @ p["out"].T
    gain = np.einsum("tbs,bs->tb", states, to_pooled)
    to_looks = weights * (gain - (weights * gain).sum(0))
    g["look"] = np.einsum("tbs,tb->s", states, to_looks)[:, None]
    to_states = weights[:, :, None] * to_pooled + to_looks[:, :, None] * p["look"][:, 0]
    to_inputs = np.zeros_like(inputs)
    for d, part in (("f", slice(0, STATE)), ("b", slice(STATE, None))):
        back, ahead = p[f"back_{d}"], np.zeros((len(wanted), STATE), np.float32)
        to_gates = np.zeros((*inputs.shape[:2], 3 * STATE), np.float32)
        g[f"back_{d}"] = np.zeros_like(back)
        for t, state, inner, both, candidate in reversed(kept[d]):
            ahead = ahead + to_states[t, :, part]
            update, reset = both[:, :STATE], both[:, STATE:]
            to_candidate = ahead * update * mask[t] * (1 - candidate**2)
            to_update = ahead * (candidate - state) * mask[t] * update * (1 - update)
            to_reset = to_candidate * inner * reset * (1 - reset)
            to_gates[t] = np.concatenate([to_update, to_reset, to_candidate], 1)
            to_inner = np.concatenate([to_update, to_reset, to_candidate * reset], 1)
            g[f"back_{d}"] += state.T @ to_inner
            ahead = ahead * (1 - update * mask[t]) + to_inner @ back.T
        g[f"in_{d}"] = np.einsum("tbi,tbg->ig", inputs, to_gates, optimize=True)
        g[f"bias_{d}"] = to_gates.sum((0, 1))
        to_inputs += to_gates @ p[f"in_{d}"].T
    flat = (to_inputs * mask).reshape(-1, WORD_SIZE + CHAR_SIZE)
    by_word = np.stack([np.bincount(number.ravel(), flat[:, i], len(present)) for i in range(flat.shape[1])], 1)
    g["words"], g["chars"] = np.zeros_like(p["words"]), np.zeros_like(p["chars"])
    np.add.at(g["words"], known.slots, by_word[:, :WORD_SIZE])
    by_triple = np.repeat(by_word[:, WORD_SIZE:], np.diff(known.ends, prepend=0), axis=0)
    g["chars"] += np.stack([np.bincount(known.triples, by_triple[:, i], CHAR_SLOTS) for i in range(CHAR_SIZE)], 1).astype(np.float32)
    g["chars"][0] = 0
    return g


def train(texts: pa.Array, toxic: np.ndarray, seed: int = 0, epochs: int = EPOCHS) -> Parameters:
    """Fit the network. A document's label holds for its worst window, as the network sees it
    so far; the first pass takes all windows. A fourth of the documents only serves to place the
    threshold. Without documents of both kinds in each part nothing is learned."""
    rng = np.random.default_rng(seed)
    p = new_parameters(rng)
    judges = np.arange(len(toxic)) % 4 == 3
    check, check_toxic = texts.filter(pa.array(judges)), toxic[judges]
    texts, toxic = texts.filter(pa.array(~judges)), toxic[~judges]
    known, places, owner = _all_windows(texts)
    if len(set(toxic[owner].tolist())) < 2 or len(set(check_toxic.tolist())) < 2:
        return p | {"out": np.zeros_like(p["out"]), "bias": np.full(1, -5, np.float32)}
    wanted = toxic[owner].astype(np.float32)
    first, second = ({k: np.zeros_like(v) for k, v in p.items()} for _ in range(2))
    step = 0
    for epoch in range(epochs):
        chosen = np.arange(len(owner))
        if epoch:
            order = np.lexsort((-score_windows(p, known, places), owner))
            chosen = order[np.diff(owner[order], prepend=-1) > 0]
        chosen = rng.permutation(chosen)
        for at in range(0, len(chosen), BATCH):
            part = chosen[at : at + BATCH]
            step += 1
            for k, g in _gradients(p, known, places[part], wanted[part]).items():
                first[k] += 0.1 * (g - first[k])
                second[k] += 0.01 * (g * g - second[k])
                fair = RATE * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
                p[k] -= (fair * first[k] / (np.sqrt(second[k]) + 1e-8)).astype(np.float32)
    return _balanced(p, score_texts(p, check), check_toxic)


def _all_windows(texts: pa.Array) -> tuple[Vocabulary, np.ndarray, np.ndarray]:
    """The windows of all texts together."""
    parts, shift = [*_pieces(texts)], 0
    places = [np.empty((0, WINDOW), np.int64)]
    for _, known, own, _ in parts:
        places.append(np.where(own < 0, -1, own + shift))
        shift += len(known.slots)
    known = reduce(Vocabulary.__add__, (part[1] for part in parts), Vocabulary(*np.empty((3, 0), np.int64)))
    return known, np.concatenate(places), np.concatenate([np.empty(0, np.int64), *[row + owner for row, _, _, owner in parts]])


def _balanced(p: Parameters, scores: np.ndarray, toxic: np.ndarray) -> Parameters:
    """Shift the last bias so that 0.5 lies where it parts the training documents with the fewest mistakes."""
    order = np.argsort(scores)
    missed = np.concatenate([[0], toxic[order].cumsum()]) / toxic.sum()
    accused = np.concatenate([[0], (~toxic[order]).cumsum()]) / (~toxic).sum()
    wrong = missed + 1 - accused
    best = np.flatnonzero(wrong == wrong.min())
    ends = np.clip(np.concatenate([[0], scores[order], [1]])[[best[0], best[-1] + 1]], 1e-6, 1 - 1e-6)
    return p | {"bias": (p["bias"] - np.log(ends / (1 - ends)).mean()).astype(np.float32)}


def _sample(rows: DataFrame, *order: str) -> DataFrame:
    """The first DOCS_PER_LABEL rows of each kind. Every partition first keeps its own, so none is sorted in one task."""
    first = lambda toxic: rows.where(F.col("toxic") == F.lit(toxic)).orderBy(*order).limit(DOCS_PER_LABEL)
    return first(True).union(first(False))


def learn_network(labelled: DataFrame, text_col: str = "text", toxic_col: str = "toxic", seed: int = 0) -> Parameters:
    """Train on a bounded sample: per label, the DOCS_PER_LABEL documents with the smallest text hashes.

    Rows with a null text or label teach nothing.
    """
    rows = labelled.where(F.col(text_col).isNotNull() & F.col(toxic_col).isNotNull())
    rows = rows.select(F.col(text_col).alias("text"), (F.col(toxic_col) == 1).alias("toxic"), F.xxhash64(text_col).alias("order"))
    sample = _sample(rows, "order", "text").collect()
    sample.sort(key=lambda row: (not row["toxic"], row["order"], row["text"]))
    return train(pa.array([r["text"] for r in sample], pa.string()), np.array([r["toxic"] for r in sample], bool), seed)


def labelled_sample(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Text and ``toxic`` of the documents that ``learn_network`` picks among all labelled ones.

    They are picked by the hashes of their texts, so that no other text is moved.
    """
    order = F.xxhash64(text_col).alias("_order")
    hashed = docs.where(F.col(text_col).isNotNull()).select(id_col, order)
    known = labels.where(F.col("toxic").isNotNull()).select(id_col, (F.col("toxic") == 1).alias("toxic"))
    picked = _sample(hashed.join(known, id_col).distinct().checkpoint(), "_order", id_col)
    texts = docs.select(id_col, text_col, order)
    return texts.join(F.broadcast(picked), [id_col, "_order"]).select(text_col, F.col("toxic").cast("int").alias("toxic"))


def score_toxicity(docs: DataFrame, network: Parameters, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: id and ``score``, 0 to 1. Null and empty texts score 0. Repeated rows are scored each, with
    equal results; an empty table gives no row. Other columns are ignored."""
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = score_texts(shared.value, batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["id", "score"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(score, f"id {id_type}, score double").withColumnRenamed("id", id_col)


def drop_toxic(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows that a network trained on the labelled documents scores under 0.5, with all their columns."""
    network = learn_network(labelled_sample(docs, labels, id_col, text_col), text_col)
    shared, text_at = docs.sparkSession.sparkContext.broadcast(network), docs.columns.index(text_col)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(score_texts(shared.value, batch.column(text_at)) < 0.5))

    return docs.mapInArrow(keep, docs.schema)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned without the held-out fold."""
    docs = read_documents(spark, root)
    held_out = fold_of("doc_id", FOLDS) == HELD_OUT_FOLD
    labels = read_table(spark, root, "labels").select("doc_id", "toxic")
    network = learn_network(labelled_sample(docs.where(~held_out), labels))
    scored = score_toxicity(docs, network)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
