"""Quality rules: a linear-chain conditional random field marks the lines of a text as content or boilerplate."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.words import SPACE, texts, window_hashes, word_hashes, word_spans

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True
_CONTINUED = np.zeros(256, bool)
_CONTINUED[128:192] = True
_UPPER = np.zeros(256, bool)
_UPPER[65:91] = True
_PUNCTUATION = np.zeros(256, bool)
_PUNCTUATION[list(b"!?=_-/\\{}[]()^~;:@+")] = True
_DIGIT = np.zeros(256, bool)
_DIGIT[48:58] = True

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
FEATURES = 11
SAMPLE_DOCUMENTS = 4000  # bound of the labelled sample that the field is trained on
STEPS = 150  # of gradient ascent
MIN_CONTENT = 0.5  # share of words in content lines from which a text is kept


@dataclass(frozen=True)
class LineField:
    """Weights of the field: content lines score ``features @ emission``, neighbours ``transition``."""

    emission: np.ndarray
    transition: np.ndarray


@dataclass(frozen=True)
class TextProfile:
    """Counts of one text, and the features and word counts of its lines that have words."""

    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int
    lines: np.ndarray
    line_words: np.ndarray


def _covered(hashes: np.ndarray, size: int) -> np.ndarray:
    """Which words lie in windows of ``size`` words that occur twice or more in the text."""
    windows = window_hashes(hashes, size)
    covered = np.zeros(len(hashes), bool)
    if len(windows) > 1:
        order = np.argsort(windows, kind="stable")
        equal = windows[order[1:]] == windows[order[:-1]]
        twice = np.zeros(len(windows), bool)
        twice[order[1:][equal]] = twice[order[:-1][equal]] = True
        for k in range(size):
            covered[k : k + len(windows)] |= twice
    return covered


def profile(data: np.ndarray) -> TextProfile:
    """The counts and line features of one text, given as UTF-8 bytes."""
    starts, ends = word_spans(data)
    n = len(starts)
    symbols = SYMBOLS[data]
    if not n:
        return TextProfile(0, 0, int(symbols.sum()), 0, 0, np.zeros((0, FEATURES), np.float32), np.zeros(0, np.int64))
    hashes = word_hashes(data, starts, ends)
    repeated = _covered(hashes, 3)

    breaks = np.flatnonzero(data == 10)
    line_of_word = np.searchsorted(breaks, starts)
    first = np.flatnonzero(np.r_[True, np.diff(line_of_word) > 0])  # first word of each line that has one
    words = np.diff(np.r_[first, n])
    begins = np.r_[0, breaks + 1][line_of_word[first]]
    finish = np.r_[breaks, len(data)][line_of_word[first]]
    seen: set[bytes] = set()
    duplicate = np.zeros(len(first), bool)
    for i, (a, b) in enumerate(zip(begins.tolist(), finish.tolist(), strict=True)):
        line = data[a:b].tobytes()
        duplicate[i] = line in seen
        seen.add(line)

    plain = ~_CONTINUED[data] & ~SPACE[data]

    def share(mask: np.ndarray, of: np.ndarray) -> np.ndarray:
        sums = np.r_[0, np.cumsum(mask)]
        return (sums[finish] - sums[begins]) / of

    chars = share(plain, 1)
    same = np.r_[False, hashes[1:] == hashes[:-1]]
    lines = np.stack(
        [
            np.ones(len(first)),
            share(symbols, chars),
            share(symbols, words).clip(0, 1),
            share(_UPPER[data], chars),
            share(_PUNCTUATION[data], chars),
            share(_DIGIT[data], chars),
            np.add.reduceat(repeated, first, dtype=float) / words,
            np.add.reduceat(same, first, dtype=float) / words,
            duplicate,
            words < 4,
            np.abs(chars / words - 5.5).clip(0, 10) / 10,
        ],
        axis=1,
    ).astype(np.float32)
    return TextProfile(n, int(plain.sum()), int(symbols.sum()), int(duplicate.sum()), int(repeated.sum()), lines, words)


def train_field(lines: list[np.ndarray], content: list[np.ndarray], steps: int = STEPS) -> LineField:
    """Maximise the conditional likelihood of line labels by gradient ascent over all sequences at once.

    Sequences are sorted by length, so that step ``t`` of the forward and
    backward passes works on the leading rows that still have a line ``t``.
    """
    order = sorted(range(len(lines)), key=lambda i: -len(lines[i]))
    lines, content = [lines[i] for i in order], [content[i].astype(int) for i in order]
    lengths = np.array([len(x) for x in lines])
    longest, n_all = int(lengths.max(initial=0)), max(1, int(lengths.sum()))
    alive = [int((lengths > t).sum()) for t in range(longest)]
    x = [np.stack([lines[i][t] for i in range(alive[t])]).astype(float) for t in range(longest)]
    y = [np.array([content[i][t] for i in range(alive[t])]) for t in range(longest)]
    emission, transition = np.zeros(FEATURES), np.zeros((2, 2))
    gold = np.zeros((2, 2))
    for t in range(1, longest):
        np.add.at(gold, (y[t - 1][: alive[t]], y[t]), 1)
    speed = [np.full(FEATURES, 1e-8), np.full((2, 2), 1e-8)]
    for _ in range(steps):
        score = [np.exp(np.clip(np.stack([np.zeros(alive[t]), x[t] @ emission], 1), -30, 30)) for t in range(longest)]
        move, forward, backward = np.exp(transition), [], [None] * longest
        for t in range(longest):
            now = score[t] * (forward[t - 1][: alive[t]] @ move if t else 1.0)
            forward.append(now / now.sum(1, keepdims=True))
        for t in reversed(range(longest)):
            back = np.ones((alive[t], 2))
            if t + 1 < longest:
                back[: alive[t + 1]] = (score[t + 1] * backward[t + 1]) @ move.T
            backward[t] = back / back.sum(1, keepdims=True)
        up, across = -1e-3 * emission, gold - 1e-3 * transition
        for t in range(longest):
            odds = forward[t] * backward[t]
            up = up + (y[t] - odds[:, 1] / odds.sum(1)) @ x[t]
            if t:
                pair = forward[t - 1][: alive[t], :, None] * move * (score[t] * backward[t])[:, None, :]
                across = across - (pair / pair.sum((1, 2), keepdims=True)).sum(0)
        for value, slope, seen in ((emission, up / n_all, speed[0]), (transition, across / n_all, speed[1])):
            seen += slope**2
            value += 0.5 * slope / np.sqrt(seen)
    return LineField(emission, transition)


def content_lines(field: LineField, lines: np.ndarray) -> np.ndarray:
    """The most likely labelling of a text's lines (Viterbi): true for content."""
    if not len(lines):
        return np.zeros(0, bool)
    (stay0, to1), (to0, stay1) = field.transition.tolist()
    junk, good, back = 0.0, 0.0, []
    for i, score in enumerate((lines @ field.emission).tolist()):
        if i:
            from0, from1 = junk + to1 > good + stay1, junk + stay0 > good + to0
            back.append((from1, from0))
            junk, good = (junk + stay0 if from1 else good + to0), (junk + to1 if from0 else good + stay1)
        good += score
    label = [good >= junk]
    for from1, from0 in reversed(back):
        label.append(not (from0 if label[-1] else from1))
    return np.array(label[::-1])


def _line_samples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [profile(data) for data in texts(batch.column("text"))]
        yield pa.RecordBatch.from_arrays(
            [batch.column("quality"), pa.array([p.lines.astype("<f4").tobytes() for p in found], pa.binary())],
            ["quality", "lines"],
        )


def fit_quality_field(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> LineField:
    """Train the field on about ``sample`` labelled documents (``labels``: ``doc_id``, ``quality`` 0 or 1).

    The lines of a good document count as content, those of a bad one as
    boilerplate, and so does a line that repeats an earlier one.
    """
    labels = labels.select("doc_id", F.col("quality").cast("int").alias("quality")).where("quality in (0, 1)")
    counts = {q: n for q, n in labels.groupBy("quality").count().collect()}
    chosen = None
    for quality, n in counts.items():  # as many of each, as far as there are
        share = min(1.0, sample / 2 / n)
        part = labels.where((F.col("quality") == quality) & (F.pmod(F.xxhash64("doc_id"), F.lit(2**31)) < int(share * 2**31)))
        chosen = part if chosen is None else chosen.union(part)
    if chosen is None:
        return LineField(np.eye(1, FEATURES)[0], np.zeros((2, 2)))  # without labels every line is content
    rows = docs.select("doc_id", F.col("text").cast("string")).join(F.broadcast(chosen.dropDuplicates(["doc_id"])), "doc_id")
    rows = rows.select("quality", "text").mapInArrow(_line_samples, "quality int, lines binary").toPandas()
    lines = [np.frombuffer(raw, "<f4").reshape(-1, FEATURES) for raw in rows["lines"]]
    content = [np.full(len(x), bool(q)) & (x[:, 8] == 0) for x, q in zip(lines, rows["quality"], strict=True)]
    return train_field(lines, content)


_RESULT = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, content_share double"
)


def quality_rules(docs: DataFrame, field: LineField) -> DataFrame:
    """Judge every text by simple counts and by the share of its words in lines marked as content.

    Returns a row per document. ``base_failed`` is true under ``MIN_WORDS`` words,
    or when more than half of the words lie in three-word windows that the text
    repeats. ``kept`` needs, besides, a ``content_share`` of ``MIN_CONTENT``. A
    null or empty text has no words and fails.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for data in texts(batch.column("text")):
                p = profile(data)
                failed = p.n_words < MIN_WORDS or 100 * p.n_repeat_words > MAX_REPEATED_PERCENT * p.n_words
                content = float(p.line_words[content_lines(field, p.lines)].sum() / max(1, p.n_words))
                rows.append((p.n_words, p.word_chars, p.n_symbols, p.n_dup_lines, p.n_repeat_words, failed,
                             not failed and content >= MIN_CONTENT, content))
            columns = list(zip(*rows, strict=True)) or [[]] * 8
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64())]
                + [pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 5 + [pa.bool_()] * 2 + [pa.float64()], strict=True)],
                [f.split()[0] for f in _RESULT.split(", ")],
            )

    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(run, _RESULT)
