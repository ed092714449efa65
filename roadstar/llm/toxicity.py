"""Toxic spans and document scores from a linear-chain conditional random field.

The field labels each word of a text as toxic or not. Labels exist for whole documents only, so the
training words get theirs from them: in a toxic document, a word is toxic if it, or the letters that
it starts with, occur almost only in toxic documents. The field then weighs words, their beginnings
and endings, and how labels follow each other; forward-backward marginals give each word's probability.
A document's score is a logistic function of its marginals, fitted on the same sample.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstar.llm.shared import slices, table
from roadstar.llm.words import WordTable, kept_table

THRESHOLD = 0.3
# The model is fitted on at most so many labelled documents of each class, none longer than MAX_SAMPLE_CHARS.
SAMPLE_PER_CLASS = 1500
MAX_SAMPLE_CHARS = 10_000
# A word feature marks a toxic word if at least this share of its documents, classes weighed alike, is toxic.
MIN_TOXIC_SHARE = 0.97
MAX_CHANCE_CUES = 0.05
MIN_DOCUMENTS = 6
SAMPLE_SEGMENTS = 8_000
SEGMENT = 32
WORD = re.compile(r"[^\x20\x09-\x0D]+")
TRIMMED = ".,;:!?\"'()[]{}*_-|"


@dataclass(frozen=True)
class ToxicityModel:
    """``weights`` of word features, ``change`` (the score of label i followed by label j), and the document function."""

    weights: dict[str, float]
    bias: float
    change: tuple[tuple[float, float], tuple[float, float]]
    document: tuple[float, ...]

    def emissions(self, words: list[str]) -> np.ndarray:
        """Log-odds of toxic against clean that each word brings by itself."""
        get = self.weights.get
        return np.array([self.bias + sum(get(f, 0.0) for f in features(word)) for word in words], np.float32)


def features(word: str) -> list[str]:
    """The word itself, how it starts and how it ends, in lower case and without punctuation around it."""
    word = word.lower().strip(TRIMMED)
    return [f"={word}", f"^{word[:3]}", f"^{word[:4]}", f"^{word[:5]}", f"${word[-3:]}"]


def marginals(odds: np.ndarray, starts: np.ndarray, change: np.ndarray, steps: int | None = None) -> np.ndarray:
    """P(toxic) of each word of several texts that follow each other in ``odds``; a text begins at each of ``starts``."""
    ahead, behind = passes(odds, starts, change, steps)
    toxic, clean = ahead * behind, (1 - ahead) * (1 - behind)
    return toxic / (toxic + clean)


def joint_marginals(odds: np.ndarray, ahead: np.ndarray, behind: np.ndarray, change: np.ndarray) -> np.ndarray:
    """P(label of a word, label of the next) for neighbours in the last dimension of the three arrays; labels come first in the result."""
    before, after = np.stack((1 - ahead[..., :-1], ahead[..., :-1])), np.stack((1 - behind[..., 1:], behind[..., 1:] * np.exp(np.clip(odds[..., 1:], -30, 30))))
    joint = before[:, None] * after[None] * np.exp(change).reshape(2, 2, *(1,) * odds.ndim)
    return joint / joint.sum(axis=(0, 1))


def passes(odds: np.ndarray, starts: np.ndarray, change: np.ndarray, steps: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """P(toxic) of each word given the words up to it, and given those after it.

    All words are laid out in lanes of equal length that advance together. Since two labels make the
    state a single ratio, each lane is run from both pure states first, which gives its effect on any
    entry state; then the lanes are chained, and a second run uses the true entry states.
    ``steps`` sets the length of a lane; if every lane holds whole texts, nothing needs chaining.
    """
    n = len(odds)
    if not n:
        return np.zeros(0), np.zeros(0)
    steps = steps or max(1, int(np.sqrt(n)))
    lanes = -(-n // steps)
    grow = np.exp(np.clip(np.pad(odds.astype(np.float64), (0, lanes * steps - n)), -30, 30)).reshape(lanes, steps).T
    first = np.zeros(lanes * steps, bool)
    first[starts[starts < n]] = True
    first[n:] = True
    last = np.roll(first, -1)
    last[-1] = True
    first, last = first.reshape(lanes, steps).T, last.reshape(lanes, steps).T
    move = np.exp(change)

    def run(order: range, enter: np.ndarray, forward: bool, keep: np.ndarray | None) -> np.ndarray:
        """Carry P(toxic) of each lane's neighbouring word over the lane; ``enter`` has a column for each lane."""
        state = enter
        for t in order:
            if forward:
                clean, toxic = (1 - state) * move[0, 0] + state * move[1, 0], (1 - state) * move[0, 1] + state * move[1, 1]
                clean, toxic = np.where(first[t], 1.0, clean), np.where(first[t], 1.0, toxic) * grow[t]
                state = toxic / (clean + toxic)
                if keep is not None:
                    keep[t] = state
            else:
                state = np.where(last[t], 0.5, state)
                if keep is not None:
                    keep[t] = state
                clean, toxic = 1 - state, state * grow[t]
                clean, toxic = move[0, 0] * clean + move[0, 1] * toxic, move[1, 0] * clean + move[1, 1] * toxic
                state = toxic / (clean + toxic)
        return state

    kept = []
    for forward in (True, False):
        order = range(steps) if forward else range(steps - 1, -1, -1)
        keep = np.empty((steps, lanes))
        if first[0].all():
            run(order, np.full(lanes, 0.5), forward, keep)
            kept.append(keep.T.ravel()[:n])
            continue
        matrix = _lane_effects(order, forward, lanes, grow, first, last, move)
        enter, state = np.empty(lanes), np.array([0.5, 0.5])
        for lane in range(lanes) if forward else range(lanes - 1, -1, -1):
            enter[lane] = state[1]
            state = matrix[lane] @ state
            state /= state.sum()
        run(order, enter, forward, keep)
        kept.append(keep.T.ravel()[:n])
    return tuple(kept)


def _lane_effects(order, forward, lanes, grow, first, last, move) -> np.ndarray:
    """For each lane the matrix that takes the weights of (clean, toxic) at its entry to those at its exit."""
    effect = np.broadcast_to(np.eye(2), (lanes, 2, 2)).copy()
    for t in order:
        if forward:
            entering = effect.sum(axis=1)
            effect = np.einsum("ij,lik->ljk", move, effect)
            effect[first[t]] = entering[first[t]][:, None, :]
            effect[:, 1] *= grow[t][:, None]
        else:
            entering = effect.sum(axis=1) / 2
            effect[last[t]] = entering[last[t]][:, None, :]
            effect[:, 1] *= grow[t][:, None]
            effect = np.einsum("ij,ljk->lik", move, effect)
        effect /= effect.sum(axis=(1, 2), keepdims=True)
    return effect


def summaries(toxic: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """What the document function sees of each text: how many words are toxic (a logarithm), their share, the largest marginal."""
    full = lengths > 0
    out = np.zeros((len(lengths), 3))
    if full.any():
        total, most = np.add.reduceat(np.where(toxic < 0.5, 0, toxic), starts[full]), np.maximum.reduceat(toxic, starts[full])
        out[full] = np.column_stack((np.log1p(total), np.sqrt(total / lengths[full]), most))
    return out


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts in a row, and how many each text has; null texts have none."""
    parts = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.large_string()), ""))
    words, owner = parts.flatten(), pc.list_parent_indices(parts)
    real = pc.not_equal(words, "")
    return words.filter(real), np.bincount(owner.filter(real).to_numpy(), minlength=len(texts))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _ascend(gradient, start: np.ndarray, rounds: int, rate: float) -> np.ndarray:
    """Maximise by Adam steps over the whole sample; no randomness, so that reruns agree."""
    x, mean, square = start.copy(), np.zeros_like(start), np.zeros_like(start)
    for i in range(1, rounds + 1):
        g = gradient(x)
        mean, square = 0.9 * mean + 0.1 * g, 0.99 * square + 0.01 * g * g
        x += rate * (mean / (1 - 0.9 ** i)) / (np.sqrt(square / (1 - 0.99 ** i)) + 1e-8)
    return x


def _unlike(texts: list[str]) -> np.ndarray:
    """The positions of texts that aren't near-copies of an earlier one: the three words of least hash differ.

    The rare words of a much-copied toxic text would look like marks of toxicity.
    """
    first: dict[tuple, int] = {}
    for i, text in enumerate(texts):
        first.setdefault(tuple(sorted({zlib.crc32(word.encode()) for word in text.split()})[:3]), i)
    return np.array(sorted(first.values()), int)


def fit(texts: list[str], toxic: list[int], toxic_share: float) -> ToxicityModel:
    """Fit the field and the document function on labelled texts; ``toxic_share`` is the share of toxic texts outside this sample."""
    picked = _unlike(texts)
    texts, y = [texts[i] for i in picked], np.array(toxic, bool)[picked]
    if not y.any() or y.all():
        level = float(np.log((toxic_share + 1e-3) / (1 - toxic_share + 1e-3)))
        return ToxicityModel({}, -10.0, ((0.0, 0.0), (0.0, 0.0)), (0.0, 0.0, 0.0, level))
    words, lengths = split_words(pa.array(texts, pa.string()))
    encoded = words.dictionary_encode()
    distinct, at, owner = encoded.dictionary.to_pylist(), encoded.indices.to_numpy(), np.repeat(np.arange(len(texts)), lengths)
    number: dict[str, int] = {}
    of_word = np.array([[number.setdefault(f, len(number)) for f in features(word)] for word in distinct], np.int64)
    doc, word = np.divmod(np.unique(owner * len(distinct) + at), len(distinct))
    doc, feature = np.divmod(np.unique(doc[:, None] * len(number) + of_word[word]), len(number))
    in_toxic, in_clean = np.bincount(feature[y[doc]], minlength=len(number)), np.bincount(feature[~y[doc]], minlength=len(number))

    # A cue is a word or beginning seen so often in toxic documents alone that chance would hardly give one such feature.
    rate = in_toxic / y.sum()
    cue = (rate >= MIN_TOXIC_SHARE * (rate + in_clean / (~y).sum())) & (in_toxic * -np.log(y.mean()) > np.log(len(number) / MAX_CHANCE_CUES))
    cue &= np.array([f[0] in "=^" and len(f) > 3 for f in number])
    cued = cue[of_word].any(axis=1)
    used = (in_toxic + in_clean >= MIN_DOCUMENTS).astype(float)
    label = cued[at] & y[owner]

    # The field learns from all segments with a toxic word, up to a bound, and from as many others.
    segments = np.arange(len(at) // SEGMENT * SEGMENT).reshape(-1, SEGMENT)
    marked = label[segments].any(axis=1)
    chosen = segments[np.concatenate([half[:: 1 + len(half) // SAMPLE_SEGMENTS] for half in (np.flatnonzero(marked), np.flatnonzero(~marked))])]
    seen, truth, starts = at[chosen], label[chosen], np.arange(len(chosen)) * SEGMENT
    n = len(number)

    def gradient(x: np.ndarray) -> np.ndarray:
        change = np.array([[0.0, x[n + 1]], [x[n + 2], x[n + 3]]])
        odds = (x[of_word].sum(axis=1) + x[n])[seen]
        ahead, behind = (state.reshape(truth.shape) for state in passes(odds.ravel(), starts, change, SEGMENT))
        toxic, clean = ahead * behind, (1 - ahead) * (1 - behind)
        error = truth - toxic / (toxic + clean)
        of_distinct = np.bincount(seen.ravel(), error.ravel(), len(distinct))
        weights = np.bincount(of_word.ravel(), np.repeat(of_distinct, of_word.shape[1]), n) * used
        was, now = truth[:, :-1], truth[:, 1:]
        expected = joint_marginals(odds, ahead, behind, change).sum(axis=(2, 3))
        pairs = [(~was & now).sum() - expected[0, 1], (was & ~now).sum() - expected[1, 0], (was & now).sum() - expected[1, 1]]
        return np.concatenate((weights, [error.sum()], pairs)) - 1.0 * x

    x = _ascend(gradient, np.append(np.zeros(n), [-3.0, 0.0, 0.0, 0.0]), 50, 0.2)
    weights = {f: round(float(w), 4) for f, w in zip(number, x) if abs(w) > 0.05}
    change = ((0.0, float(x[n + 1])), (float(x[n + 2]), float(x[n + 3])))
    model = ToxicityModel(weights, float(x[n]), change, ())
    begins = np.cumsum(lengths) - lengths
    seen_of = summaries(marginals(model.emissions(distinct)[at], begins[lengths > 0], np.array(change)), begins, lengths)
    inputs = np.column_stack((seen_of, np.ones(len(texts))))
    weight = np.where(y, toxic_share / y.mean(), (1 - toxic_share) / (1 - y.mean()))
    document = _ascend(lambda c: inputs.T @ (weight * (y - _sigmoid(inputs @ c))) - 0.01 * c, np.zeros(4), 800, 0.05)
    return ToxicityModel(weights, model.bias, change, tuple(map(float, document)))


def labelled_sample(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> tuple[list[str], list[int], float]:
    """At most ``per_class`` documents of each label, chosen by a hash of their id, and the share of toxic labels among all.

    Rows of ``labels`` without id or label are left out.
    """
    known = labels.select(F.col("doc_id").alias("_id"), F.col("toxic").cast("int").alias("_toxic")).where("_id is not null and _toxic in (0, 1)")
    share = known.agg(F.avg("_toxic")).first()[0] or 0.0
    sizes = docs.select(F.col("doc_id").alias("_id"), F.length("text").alias("_chars")).where(f"_chars <= {MAX_SAMPLE_CHARS}")
    ranked = known.join(sizes, "_id").select("_id", "_toxic")
    picked = [ranked.where(F.col("_toxic") == k).orderBy(F.xxhash64("_id"), "_id").limit(per_class) for k in (0, 1)]
    wanted = F.broadcast(picked[0].unionByName(picked[1]))  # 2 * per_class rows at most
    rows = docs.join(wanted, docs["doc_id"] == wanted["_id"]).where(F.length("text") <= MAX_SAMPLE_CHARS).select("_id", "text", "_toxic")
    found = sorted(map(tuple, rows.limit(2 * per_class).collect()))
    return [text for _, text, _ in found], [toxic for _, _, toxic in found], float(share)


def held_out(doc_id) -> F.Column:
    """True for the quarter of documents whose labels are never learned from."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def spans(text: str, toxic: np.ndarray) -> list[dict]:
    """Character offsets of runs of words that are more likely toxic than not."""
    out: list[dict] = []
    before = False
    for match, p in zip(WORD.finditer(text), toxic.tolist()):
        if p >= 0.5 and before:
            out[-1].update(end=match.end(), score=max(out[-1]["score"], p))
        elif p >= 0.5:
            out.append({"start": match.start(), "end": match.end(), "score": p})
        before = p >= 0.5
    return out


SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))


def _tag(model: ToxicityModel, column: str, keep_below: float | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = kept_table(("toxicity", model.bias, model.document), lambda: WordTable(model.emissions))
        for batch in slices(batches):
            texts = batch.column(column)
            words, lengths = split_words(texts)
            starts = np.cumsum(lengths) - lengths
            toxic = marginals(known(words), starts[lengths > 0], np.array(model.change))
            score = _sigmoid(np.column_stack((summaries(toxic, starts, lengths), np.ones(len(texts)))) @ np.array(model.document))
            if keep_below is not None:
                yield batch.filter(pa.array(score < keep_below))
                continue
            found: list[list[dict]] = [[] for _ in lengths]
            for i in np.unique(np.searchsorted(np.cumsum(lengths), np.flatnonzero(toxic >= 0.5), side="right")).tolist():
                found[i] = spans(texts[i].as_py(), toxic[starts[i]:starts[i] + lengths[i]])
            yield pa.record_batch([batch.column("doc_id"), pa.array(score), pa.array(found, SPANS)], ["doc_id", "score", "spans"])
    return run


def tag_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``spans`` (offsets and score of each toxic passage) of every row.

    Null and empty texts get the score of a text without toxic words, and no spans.
    """
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(_tag(model, "text", None), "doc_id long, score double, spans array<struct<start: int, end: int, score: double>>")


def learn(spark: SparkSession, docs: DataFrame, root: str) -> ToxicityModel:
    """The model of the labels that lie beside the documents, without those held out."""
    return fit(*labelled_sample(docs, table(spark, root, "labels").where(~held_out(F.col("doc_id")))))


def score_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Score every document; ``held_out`` marks those whose labels the model hasn't seen."""
    docs = table(spark, root, "documents")
    return tag_toxicity(docs, learn(spark, docs, root)).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "spans")


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents that score below the threshold, with all their columns."""
    return docs.mapInArrow(_tag(learn(spark, docs, root), "text", THRESHOLD), docs.schema)
