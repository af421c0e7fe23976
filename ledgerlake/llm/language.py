"""Language identification with a blended-spectrum string kernel."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.words import texts

SAMPLE_PER_LANGUAGE = 400  # bound of the training texts of each language
LANDMARKS_PER_LANGUAGE = 24
RIDGE = 1e-2
_GAP = 1  # the symbol of anything but letters
_MAX_SYMBOLS = 128
_BATCH = 256


@dataclass(frozen=True)
class LanguageModel:
    """``symbols`` maps code points to symbols, ``columns`` n-gram codes to columns of ``landmarks``.

    ``weights`` takes normalised kernel values to a score per language.
    """

    languages: list[str]
    symbols: np.ndarray
    columns: np.ndarray
    landmarks: np.ndarray
    norms: np.ndarray
    weights: np.ndarray


def _letters(text: str) -> np.ndarray:
    return np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)


def _codes(symbols: np.ndarray, text: str) -> np.ndarray:
    """Codes of the n-grams of one, two and three symbols, blended in one range."""
    s = symbols[_letters(text)].astype(np.int32)
    s = np.concatenate([[_GAP], s, [_GAP]]).astype(np.int32)
    pairs = s[:-1] * _MAX_SYMBOLS + s[1:]
    size = _MAX_SYMBOLS
    return np.concatenate([s, size + pairs, size + size**2 + pairs[:-1] * size + s[2:]])


_N_CODES = _MAX_SYMBOLS + _MAX_SYMBOLS**2 + _MAX_SYMBOLS**3


def _presence(model_symbols: np.ndarray, columns: np.ndarray, batch: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Which landmark n-grams each text has, and how many different n-grams it has at all."""
    hits = np.zeros((len(batch), int(columns.max()) + 1), np.float32)
    sizes = np.zeros(len(batch))
    for row, text in enumerate(batch):
        codes = np.unique(_codes(model_symbols, text))
        hits[row, columns[codes]] = 1
        sizes[row] = len(codes)
    hits[:, 0] = 0  # column 0 stands for n-grams that no landmark has
    return hits, sizes


def train_language_model(samples: list[tuple[str, str]]) -> LanguageModel:
    """Fit one-versus-rest kernel ridge regression on (text, language) pairs in a Nyström feature space.

    The kernel of two texts is the number of n-grams of one to three characters
    that both have, over the geometric mean of their numbers of n-grams.
    """
    languages = sorted({language for _, language in samples})
    counts: dict[str, int] = {}
    for text, _ in samples:
        for letter in set(text.lower()):
            if letter.isalpha():
                counts[letter] = counts.get(letter, 0) + 1
    # The most frequent letters have symbols of their own; all others share these by hash, so that
    # scripts with thousands of letters keep their n-grams apart.
    alphabet = sorted(counts, key=lambda c: (-counts[c], c))[: _MAX_SYMBOLS - 2]
    letters = np.arange(sys.maxunicode + 1, dtype=np.uint64)
    symbols = (2 + (letters * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(40)) % np.uint64(_MAX_SYMBOLS - 2)).astype(np.uint8)
    symbols[[c for c in range(len(symbols)) if not chr(c).isalpha()]] = _GAP
    symbols[[ord(letter) for letter in alphabet]] = np.arange(2, 2 + len(alphabet))

    marks: list[str] = []
    for language in languages:
        marks += [text for text, of in samples if of == language][:LANDMARKS_PER_LANGUAGE]
    grams = [np.unique(_codes(symbols, text)) for text in marks]
    known = np.unique(np.concatenate(grams))
    columns = np.zeros(_N_CODES, np.int32)
    columns[known] = np.arange(1, len(known) + 1)
    landmarks = np.zeros((len(known) + 1, len(marks)), np.float32)
    for i, own in enumerate(grams):
        landmarks[columns[own], i] = 1
    norms = np.array([len(own) for own in grams], float)

    def kernel(batch: list[str]) -> np.ndarray:
        hits, sizes = _presence(symbols, columns, batch)
        return (hits @ landmarks) / np.sqrt(np.outer(np.maximum(sizes, 1), norms))

    values, vectors = np.linalg.eigh(kernel(marks))
    useful = values > 1e-6 * values.max()
    project = vectors[:, useful] / np.sqrt(values[useful])
    texts_, of = [t for t, _ in samples], np.array([languages.index(language) for _, language in samples])
    features = np.concatenate([kernel(texts_[i : i + _BATCH]) for i in range(0, len(texts_), _BATCH)]) @ project
    features = np.column_stack([features, np.ones(len(features))])
    goal = np.where(of[:, None] == np.arange(len(languages)), 1.0, -1.0)
    # Every language weighs the same, however many samples it has.
    balance = (1 / np.bincount(of, minlength=len(languages)))[of][:, None]
    gram = features.T @ (features * balance) + RIDGE / 10 * np.eye(features.shape[1])
    solved = np.linalg.solve(gram, features.T @ (goal * balance))
    weights = np.vstack([project @ solved[:-1], solved[-1:]])
    return LanguageModel(languages, symbols, columns, landmarks, norms, weights)


def score_languages(model: LanguageModel, batch: list[str]) -> np.ndarray:
    """Probability-like scores (rows sum to 1) of each language for each text."""
    hits, sizes = _presence(model.symbols, model.columns, batch)
    kernel = (hits @ model.landmarks) / np.sqrt(np.outer(np.maximum(sizes, 1), model.norms))
    margins = np.exp(4 * (np.column_stack([kernel, np.ones(len(kernel))]) @ model.weights).clip(-3, 3))
    return margins / margins.sum(1, keepdims=True)


def fit_language_model(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel | None:
    """Train on up to about ``per_language`` labelled texts of every language (``text``, ``lang``), chosen by id hash.

    None if no row has both a text and a language.
    """
    labelled = docs.select("doc_id", F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang"))
    labelled = labelled.where("text is not null and lang is not null")
    counts = labelled.groupBy("lang").count().collect()
    if not counts:
        return None
    share = F.create_map(*[F.lit(x) for lang, n in counts for x in (lang, int(min(1.0, per_language / n) * 2**31))])
    chosen = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(2**31)) < share[F.col("lang")])
    rows = chosen.orderBy("doc_id").select("text", "lang").collect()
    return train_language_model([(text, lang) for text, lang in rows])


def identify_language(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """The language of every whole text: ``doc_id``, ``lang_pred`` and its ``score`` from 0 to 1.

    A text that is null or has no letter is ``und`` with score 0; without a model, all are.
    """
    if model is None:
        return docs.select(F.col("doc_id").cast("long"), F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for whole in batches:
            for at in range(0, len(whole), _BATCH):
                batch = whole.slice(at, _BATCH)
                column = [data.tobytes().decode("utf-8", "replace") for data in texts(batch.column("text"))]
                scores = score_languages(model, column)
                lettered = pc.match_substring_regex(pa.array(column, pa.large_string()), r"\p{L}").to_numpy(zero_copy_only=False)
                best = scores.argmax(1)
                names = [model.languages[b] if has else "und" for b, has in zip(best, lettered, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").cast(pa.int64()), pa.array(names, pa.string()),
                     pa.array(np.where(lettered, scores.max(1), 0.0), pa.float64())],
                    ["doc_id", "lang_pred", "score"],
                )

    rows = docs.select("doc_id", F.col("text").cast("string"))
    return rows.mapInArrow(run, "doc_id long, lang_pred string, score double")


def held_out_languages(docs: DataFrame, folds: int = 3, fold: int = 1) -> DataFrame:
    """Languages of all documents from a model that never saw the documents of one fold of their ids' CRC-32.

    Adds ``held_out`` to the result of ``identify_language``.
    """
    inside = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(False))
    found = identify_language(docs, fit_language_model(docs.where(~inside)))
    return found.select("doc_id", inside.alias("held_out"), "lang_pred", "score")
