"""Toxic texts, found by a support vector machine over gapped subsequences of characters."""

from __future__ import annotations

import itertools
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.words import texts

SAMPLE_PER_LABEL = 1500  # bound of the labelled texts of each label
ORDINARY_STRINGS = 3000  # bound of the harmless strings among the training strings
LANDMARKS = 200  # harmless ones; the insults come on top
FITS = 8
DECAY = 0.7  # by which a subsequence counts less for each character it skips
SPAN = 6  # characters that the four of a subsequence span at most
WIDTH = 24  # characters of a string; longer ones are read in overlapping parts
CACHED_STRINGS = 400_000
_SYMBOLS = 32
_CODES = _SYMBOLS**4
# Distances between the neighbours of a subsequence.
_STEPS = [d for d in itertools.product(range(1, SPAN), repeat=3) if sum(d) < SPAN]
_SENTENCE = re.compile(r"[.!?\n]+")
# Letters set apart by spaces, as in "s p a c e d", are one string.
_SPACED = re.compile(r"(?<!\S)(?:\S[ \t]){3,}\S(?!\S)")
_EDGES = ".,;:!?\"'()[]{}<>*#$%&|-_"


@dataclass(frozen=True)
class ToxicityModel:
    """``weights`` holds the machine's value of every subsequence of four symbols."""

    weights: np.ndarray
    bias: float


def strings_of(text: str) -> set[str]:
    """The different strings of a text: its words in lower case without outer punctuation, and joined spaced letters."""
    words = {w.strip(_EDGES) for w in text.lower().split()}
    for run in _SPACED.findall(text.lower()):
        words.add("".join(run.split()))
    for word in [w for w in words if len(w) > WIDTH]:
        words.discard(word)
        words.update(word[i : i + WIDTH] for i in range(0, len(word) - WIDTH // 2, WIDTH // 2))
    words.discard("")
    return words


def _symbols(strings: list[str]) -> np.ndarray:
    codes = np.array(strings, f"U{WIDTH}").view(np.uint32).reshape(len(strings), WIDTH)
    out = (28 + codes % 3).astype(np.int32)  # other letters and signs share three symbols
    latin = (codes >= 97) & (codes <= 122)
    out[latin] = codes[latin] - 96
    out[(codes >= 48) & (codes <= 57)] = 27
    out[codes == 0] = 0
    # An edge symbol before and after tells a string from a part of a longer one.
    edged = np.zeros((len(strings), WIDTH + 2), np.int32)
    edged[:, 0], edged[:, 1:-1] = _SYMBOLS - 1, out
    edged[np.arange(len(strings)), (out > 0).sum(1) + 1] = _SYMBOLS - 1
    return edged


def _subsequences(strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Per string, its subsequences as codes (0: none) and how much each counts.

    The counts are normalised by the length of the string, so that long strings
    do not match better for having more subsequences.
    """
    s = _symbols(strings)
    width = max(4, int((s > 0).sum(1).max(initial=4)))
    codes, counts = [], []
    for a, b, c in _STEPS:
        n = width - a - b - c
        if n > 0:
            last = s[:, a + b + c : width]
            code = ((s[:, :n] * _SYMBOLS + s[:, a : a + n]) * _SYMBOLS + s[:, a + b : a + b + n]) * _SYMBOLS + last
            codes.append(np.where(last > 0, code, 0))
            counts.append(np.full(n, DECAY ** (a + b + c - 3), np.float32))
    code, value = np.concatenate(codes, 1), np.concatenate(counts)
    norm = np.sqrt((code > 0) @ value**2)
    return code, value / np.maximum(norm, 1e-9)[:, None]


def margins(model: ToxicityModel, strings: list[str]) -> np.ndarray:
    """The machine's decision value of every string: above 0 for insults."""
    found = np.zeros(len(strings))
    order = sorted(range(len(strings)), key=lambda i: len(strings[i]))  # batches of equal width
    for i in range(0, len(strings), 2000):
        part = order[i : i + 2000]
        code, value = _subsequences([strings[j] for j in part])
        found[part] = np.einsum("ij,ij->i", value, model.weights[code])
    return found + model.bias


def _kernel(strings: list[str], marks: list[str]) -> np.ndarray:
    """Normalised sums over the subsequences that each string shares with each landmark."""
    code, value = _subsequences(strings)
    result, table = np.zeros((len(strings), len(marks))), np.zeros(_CODES, np.float32)
    for j, (own, counts) in enumerate(zip(*_subsequences(marks), strict=True)):
        np.add.at(table, own, counts)
        table[0] = 0
        result[:, j] = np.einsum("ij,ij->i", value, table[code])
        table[own] = 0
    return result


def _fit_machine(insults: list[str], altered: list[str], harmless: list[str]) -> ToxicityModel:
    """A squared-hinge machine in the space that landmarks of both sides span (Nyström)."""
    marks = insults + harmless[-LANDMARKS:]
    train = insults + altered + harmless
    labels = np.r_[np.ones(len(insults) + len(altered)), -np.ones(len(harmless))]
    own = _kernel(marks, marks)
    values, vectors = np.linalg.eigh((own + own.T) / 2)
    useful = values > 1e-5 * values.max()
    project = vectors[:, useful] / np.sqrt(values[useful])
    x = np.column_stack([_kernel(train, marks) @ project, np.ones(len(train))])
    cost = np.r_[np.full(len(insults), 20.0), np.full(len(altered), 0.2), np.full(len(harmless), 3.0)]
    w, ridge = np.zeros(x.shape[1]), np.eye(x.shape[1]) * 1e-2
    for _ in range(8):  # Newton steps
        inside = labels * (x @ w) < 1
        a, b = x[inside], cost[inside]
        new = np.linalg.solve(a.T @ (a * b[:, None]) + ridge, a.T @ (labels[inside] * b))
        if np.allclose(new, w, atol=1e-4):
            break
        w = new
    beta, (code, value) = project @ w[:-1], _subsequences(marks)
    weights = np.zeros(_CODES, np.float32)
    np.add.at(weights, code, value * beta[:, None])
    weights[0] = 0
    return ToxicityModel(weights, float(w[-1]))


def train_toxicity_model(sentences: Iterable[tuple[str, int]], toxic_texts: int) -> ToxicityModel:
    """Fit the machine on sentences labelled 1 (from a toxic text) or 0.

    Different sentences count once, so that copies of one text do not make its
    words look telling. Strings that stand far more often in toxic sentences
    than the share of these suggests are insults, strings of harmless sentences
    are not. Harmless strings that the machine takes for insults join the next
    of a few fits, until hardly any is left.
    """
    counts: tuple[Counter, Counter] = (Counter(), Counter())
    totals = [1, 1]
    for sentence, label in set(sentences):
        totals[label] += 1
        counts[label].update(strings_of(sentence))
    odds = totals[1] / totals[0]
    least = max(5, toxic_texts // 60)
    insults = sorted(w for w, n in counts[1].items() if n >= least and n > 10 * odds * (counts[0][w] + 1) and len(w) > 2)
    harmless = sorted(w for w in counts[0] if len(w) > 2 and w not in insults)
    if not insults or not harmless:
        return ToxicityModel(np.zeros(_CODES, np.float32), -1.0)
    # An insult stays one with a character put in.
    altered = sorted({w[:i] + mark + w[i:] for w in insults for i in range(1, len(w)) for mark in "*.-"} - set(harmless))
    altered = altered[:: 1 + len(altered) // 400]
    common = sorted(harmless, key=lambda w: (-counts[0][w], w))[: ORDINARY_STRINGS // 2]
    chosen = list(dict.fromkeys(common + harmless[:: 1 + 2 * len(harmless) // ORDINARY_STRINGS]))
    for _ in range(FITS):
        model = _fit_machine(insults, altered, chosen)
        found = margins(model, harmless)
        # The worst come last, where the next fit takes its landmarks from.
        wrong = [harmless[i] for i in np.argsort(-found)[: 2 * LANDMARKS] if found[i] > -0.5]
        if not wrong:
            break
        again = set(wrong)
        chosen = [w for w in chosen if w not in again] + wrong[::-1]
    return model


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL) -> ToxicityModel:
    """Train on the sentences of up to about ``per_label`` texts of each label (``labels``: ``doc_id``, ``toxic``)."""
    labels = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("toxic in (0, 1)")
    counts = {label: n for label, n in labels.groupBy("toxic").count().collect()}
    limit = F.lit(0)
    for label, n in counts.items():
        limit = F.when(F.col("toxic") == label, int(min(1.0, per_label / n) * 2**31)).otherwise(limit)
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(2**31)) < limit).dropDuplicates(["doc_id"])
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text")).where("text is not null")
    rows = rows.join(F.broadcast(chosen), "doc_id").select("text", "toxic").collect()
    sentences = ((s.strip(), toxic) for text, toxic in rows for s in _SENTENCE.split(text) if s.strip())
    return train_toxicity_model(sentences, sum(toxic for _, toxic in rows))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score every whole text by its worst string: ``doc_id`` and ``score`` from 0 to 1 (0.5: on the boundary).

    Null and empty texts score as harmless as a text can be, 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        known: dict[str, float] = {}
        for whole in batches:
            for at in range(0, len(whole), 200):
                batch = whole.slice(at, 200)
                strings = [strings_of(data.tobytes().decode("utf-8", "replace")) for data in texts(batch.column("text"))]
                if len(known) > CACHED_STRINGS:
                    known.clear()
                new = [w for w in set().union(*strings) if w not in known]
                known.update(zip(new, margins(model, new).tolist(), strict=True))
                worst = np.array([max(map(known.__getitem__, s), default=-np.inf) for s in strings])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").cast(pa.int64()), pa.array(1 / (1 + np.exp(-4 * worst.clip(-100, 100))))],
                    ["doc_id", "score"],
                )

    rows = docs.select("doc_id", F.col("text").cast("string"))
    return rows.mapInArrow(run, "doc_id long, score double")


def held_out_toxicity(docs: DataFrame, labels: DataFrame, folds: int = 5, fold: int = 0) -> DataFrame:
    """Toxicity of all documents from a model that never saw the labels of one fold of their ids' CRC-32.

    Returns ``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 from a score of 0.5).
    """
    inside = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(False))
    found = score_toxicity(docs, fit_toxicity_model(docs, labels.where(~inside)))
    return found.select("doc_id", inside.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
