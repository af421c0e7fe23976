"""SentencePiece encoding as a best-path search that can be split inside a text, and decoding."""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.byte_encoding import UnitEncoder
from ledgerlake.llm.storage import materialise
from ledgerlake.llm.words import texts

MODEL_FILE = "piece_bpe_32k.model"
CHUNK = 32_768  # characters from which a text is split
KNOWN_BYTES = 32_000_000  # memory that each worker spends on units it has met before
WHOLE = r"(?s).+"  # the units of a vocabulary whose pieces may reach across anything
_NONE = -1e18  # score of a path that does not exist


def _word_units(pieces: Iterable[str]) -> str:
    """The pattern of the units of a vocabulary whose pieces have spaces in front only, and no line breaks.

    Where no piece joins letters to anything else, words and what stands between them are units of their own.
    """
    known = [piece.lstrip(" ") for piece in pieces]
    mixed = {c for piece in known if re.search(r"[^\W\d_]", piece) and re.search(r"[\W\d_]", piece) for c in piece if c.isalnum()}
    if any(c.isalpha() for c in mixed):
        return r" *[^ \n]+| +|\n"
    others = re.escape("".join(sorted(mixed)))  # digits such as superscripts, which pieces do join to marks
    return rf" *(?:[^\W\d_{others}]+|(?:[^\w \n]|[\d_{others}])+)| +|\n"


@dataclass(frozen=True)
class Pieces:
    """A vocabulary: id and score of every piece, with spaces written as spaces.

    A character without a piece costs ``unknown`` and becomes its UTF-8 bytes,
    whose ids start at ``first_byte``. ``longest`` is the longest piece.
    """

    ids: dict[str, int]
    scores: dict[str, float]
    names: list[bytes]
    first_byte: int
    unknown: float
    longest: int
    units: str  # pattern of the parts of a text that no piece reaches across

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids."""
        return b"".join(map(self.names.__getitem__, ids.tolist()))[1:].decode("utf-8", "replace")

    @classmethod
    def load(cls, path: str | None = None) -> Pieces:
        """Read a model file; without a path, the one in the folder that TOKENIZER_DIR names."""
        import sentencepiece

        path = path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids, names = {}, []
        scores = {}
        for i in range(model.vocab_size()):
            piece = model.id_to_piece(i).replace("▁", " ")
            if model.is_byte(i):
                names.append(bytes([int(piece[3:5], 16)]))
            elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                names.append(b"")
            else:
                ids[piece], scores[piece] = i, model.get_score(i)
                names.append(piece.encode())
        ordinary = [s for s in scores.values() if s > -1e8]
        joined = {c for p in ids if len(p) > 1 for c in p}
        if any(" " in p.lstrip(" ") for p in ids):
            units = WHOLE
        else:  # a piece has spaces in front only, so a text falls apart before them and around line breaks
            units = _word_units(ids) if "\n" not in joined else r" *[^ ]+| +"
        return cls(ids, scores, names, model.piece_to_id("<0x00>"), min(ordinary) - 10, max(map(len, ids)), units)


class Encoder:
    """Best paths through the pieces of a vocabulary."""

    def __init__(self, pieces: Pieces) -> None:
        self.pieces = pieces
        # The scores of all pieces, and None for what only begins one.
        self._scores = {piece[:i]: None for piece in pieces.scores for i in range(1, len(piece))} | pieces.scores
        # Where units begin behind the first: in front of spaces, before and behind line breaks.
        cut = r"(?!)" if pieces.units == WHOLE else r"(?<=[^ ]) |\n|(?<=\n)." if r"\n" in pieces.units else r"(?<=[^ ]) "
        self._cut = re.compile(cut)
        self._units = UnitEncoder(pieces.units, cut, lambda units: [self._best(unit) for unit in units], KNOWN_BYTES)

    def _arrivals(self, text: str, start: int, stop: int) -> tuple[list[float], list[int]]:
        """Best score from ``start`` to every position, and where the last piece on the way begins.

        Pieces begin before ``stop`` and may end after it.
        """
        scores, unknown = self._scores, self.pieces.unknown
        best, back = [_NONE] * (len(text) + 1), [-1] * (len(text) + 1)
        best[start] = 0.0
        for i in range(start, stop):
            here = best[i]
            if here == _NONE:
                continue
            alone = False
            for j in range(i + 1, len(text) + 1):
                score = scores.get(text[i:j], _NONE)
                if score == _NONE:
                    break
                if score is not None:
                    alone |= j == i + 1
                    if here + score > best[j]:
                        best[j], back[j] = here + score, i
            if not alone and here + unknown > best[i + 1]:
                best[i + 1], back[i + 1] = here + unknown, i
        return best, back

    def _trace(self, text: str, back: list[int], start: int, end: int) -> bytes:
        ids: list[int] = []
        while end > start:
            i = back[end]
            piece = self.pieces.ids.get(text[i:end])
            if piece is None:
                ids += [self.pieces.first_byte + b for b in reversed(text[i:end].encode())]
            else:
                ids.append(piece)
            end = i
        return array("i", ids[::-1]).tobytes()

    def _best(self, unit: str) -> bytes:
        return self._trace(unit, self._arrivals(unit, 0, len(unit))[1], 0, len(unit))

    def forget(self) -> None:
        """Give back the memory of what was learned, which a task does at its end."""
        self._units.forget()

    def encode(self, text: str) -> np.ndarray:
        """Ids of a whole text, which gets a space in front."""
        return self._units.encode(" " + text if text else "")

    def last_cut(self, text: str, start: int, end: int) -> int | None:
        """The last place after ``start``, up to ``end``, that no piece reaches across."""
        reach = 256
        while True:
            first = max(start + 1, end + 1 - reach)
            places = [match.start() for match in self._cut.finditer(text, first, end + 1)]
            if places or first == start + 1:
                return places[-1] if places else None
            reach *= 16

    def _ends(self, text: str, size: int) -> tuple[int, int] | None:
        """First and last place in a chunk that no piece reaches across."""
        first = self._cut.search(text, 1, size + 1)
        return (first.start(), self.last_cut(text, 0, size)) if first else None

    def transfer(self, text: str, size: int) -> np.ndarray:
        """Best scores through a chunk, by its boundary states.

        ``text`` is the chunk of ``size`` characters and what follows it, up to the
        longest piece. Entry ``[a, b]`` is the best score of pieces from character
        ``a`` to ``b`` characters after the chunk. What stands between the first and the
        last place that no piece reaches across is left out: all paths have it in common.
        """
        states = self.pieces.longest
        matrix, cuts = np.full((states, states), _NONE), self._ends(text, size)
        tail = min(states, len(text) - size + 1)
        if cuts is None:
            for a in range(min(states, size)):
                matrix[a, :tail] = self._arrivals(text, a, size)[0][size : size + tail]
            return matrix
        first, last = cuts
        out = np.array(self._arrivals(text[last:], 0, size - last)[0][size - last : size - last + tail])
        for a in range(min(states, first + 1)):
            matrix[a, :tail] = self._arrivals(text[:first], a, first)[0][first] + out
        return np.maximum(matrix, _NONE)

    def between(self, text: str, size: int, enter: int, leave: int) -> bytes:
        """Ids of the best path through a chunk from state ``enter`` to state ``leave``."""
        cuts, end = self._ends(text, size), size + leave
        if cuts is None:
            return self._trace(text, self._arrivals(text, enter, size)[1], enter, end)
        first, last = cuts
        head = self._trace(text, self._arrivals(text[:first], enter, first)[1], enter, first)
        middle = self._units.encode(text[first:last]).tobytes()
        rest = text[last:]
        tail = self._trace(rest, self._arrivals(rest, 0, size - last)[1], 0, end - last)
        return head + middle + tail


def combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Best scores through two neighbouring stretches: the max-plus product, which is associative."""
    return np.maximum((left[:, :, None] + right[None]).max(1), _NONE)


def boundary_states(matrices: list[np.ndarray]) -> list[int]:
    """The states of the best path before, between and after the chunks of one text.

    Halves are combined up to the whole text; then every join gets its state from
    the states at its ends.
    """
    states = [0] * (len(matrices) + 1)

    def product(a: int, b: int) -> np.ndarray:
        if b - a == 1:
            return matrices[a]
        if (a, b) not in known:
            middle = (a + b) // 2
            known[a, b] = combine(product(a, middle), product(middle, b))
        return known[a, b]

    known: dict[tuple[int, int], np.ndarray] = {}
    todo = [(0, len(matrices))]
    while todo:
        a, b = todo.pop()
        if b - a > 1:
            middle = (a + b) // 2
            states[middle] = int((product(a, middle)[states[a]] + product(middle, b)[:, states[b]]).argmax())
            todo += [(a, middle), (middle, b)]
    return states


_ENCODERS: dict[int, Encoder] = {}


def _encoder(shared) -> Encoder:
    """One encoder per worker process, which serves later tasks too."""
    key = shared.value.first_byte, len(shared.value.ids), shared.value.unknown
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = Encoder(shared.value)
    return _ENCODERS[key]


def _ids(values: list[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, values)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate([*values, np.zeros(0, np.int32)]).astype(np.int32))


_TOKENS = "doc_id long, ids array<int>, text_sha256 string"


def encode_pieces(docs: DataFrame, pieces: Pieces, chunk: int = CHUNK) -> DataFrame:
    """Token ids of every whole text: ``doc_id``, ``ids`` and ``text_sha256``, the digest of the text.

    The ids are the segmentation with the best sum of piece scores.

    Texts of more than ``chunk`` characters are split over tasks: each chunk
    yields the best scores between its boundary states, these are combined per
    text, and every chunk is then traced on its own. Null and empty texts have
    no ids; every row comes back, also one without an id or with that of another.
    """
    shared = docs.sparkSession.sparkContext.broadcast(pieces)
    digest = F.sha2(F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary"), 256)
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), digest.alias("text_sha256"))
    size = F.coalesce(F.length("text"), F.lit(0))

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared)
        for all_rows in batches:
            for at in range(0, len(all_rows), 200):
                batch = all_rows.slice(at, 200)
                ids = [encoder.encode(data.tobytes().decode("utf-8", "replace")) for data in texts(batch.column("text"))]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), _ids(ids), batch.column("text_sha256")], ["doc_id", "ids", "text_sha256"]
                )
        encoder.forget()

    def split(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(shared)
        for frame in frames:
            for row, text in frame.itertuples(index=False):
                text, parts, start = " " + text, [], 0
                while start < len(text):
                    end = min(start + chunk, len(text))
                    if end < len(text):  # only a run without spaces that fills a chunk is cut inside
                        end = encoder.last_cut(text, start, end) or end
                    parts.append((text[start : end + pieces_longest], end - start))
                    start = end
                yield pd.DataFrame({"row": row, "no": range(len(parts)), "part": [p for p, _ in parts],
                                    "size": [n for _, n in parts]})

    def transfers(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(shared)
        for frame in frames:
            found = [encoder.transfer(p, n).astype("<f8").tobytes() for p, n in zip(frame["part"], frame["size"], strict=True)]
            yield pd.DataFrame({"row": frame["row"], "no": frame["no"], "matrix": found})
        encoder.forget()

    def solve(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("no")
        matrices = [np.frombuffer(m, "<f8").reshape(pieces_longest, pieces_longest) for m in frame["matrix"]]
        states = boundary_states(matrices)
        return pd.DataFrame({"row": frame["row"], "no": frame["no"], "enter": states[:-1], "leave": states[1:]})

    def traced(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(shared)
        for frame in frames:
            columns = (frame[c] for c in ("part", "size", "enter", "leave"))
            ids = [np.frombuffer(encoder.between(*row), "<i4") for row in zip(*columns, strict=True)]
            yield pd.DataFrame({"row": frame["row"], "no": frame["no"], "ids": ids})
        encoder.forget()

    pieces_longest = pieces.longest
    short = rows.where(size < chunk).mapInArrow(whole, _TOKENS)
    # Written before the split, so that a task that runs again finds the same row numbers.
    long = materialise(rows.where(size >= chunk).withColumn("row", F.monotonically_increasing_id()))
    parts = long.select("row", "text").mapInPandas(split, "row long, no int, part string, size int")
    parts = materialise(parts.repartition("row", "no"))
    matrices = parts.mapInPandas(transfers, "row long, no int, matrix binary")
    states = matrices.groupBy("row").applyInPandas(solve, "row long, no int, enter int, leave int")
    traces = parts.join(states, ["row", "no"]).select("row", "no", "part", "size", "enter", "leave").mapInPandas(
        traced, "row long, no int, ids array<int>"
    )
    joined = traces.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("no", "ids"))).alias("parts"))
    joined = joined.join(long.select("row", "doc_id", "text_sha256"), "row")
    return short.union(joined.select("doc_id", F.flatten("parts.ids").alias("ids"), "text_sha256"))


def decode_pieces(tokens: DataFrame, pieces: Pieces) -> DataFrame:
    """Texts of token ids (``doc_id``, ``ids``): ``doc_id`` and ``text``. No ids make an empty text."""
    shared = tokens.sparkSession.sparkContext.broadcast(pieces)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = shared.value.decode
        for batch in batches:
            column = batch.column("ids")
            found = [decode(ids.values.to_numpy()) if ids.is_valid else "" for ids in column]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.string())], ["doc_id", "text"])

    return tokens.select("doc_id", "ids").mapInArrow(run, "doc_id long, text string")


def with_round_trip(tokens: DataFrame, pieces: Pieces) -> DataFrame:
    """Decode token ids and compare: ``doc_id``, ``n_tokens``, ``ids`` and ``round_trip``, true if the text comes back."""
    shared = tokens.sparkSession.sparkContext.broadcast(pieces)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = shared.value.decode
        for batch in batches:
            found = [decode(ids.values.to_numpy()).encode() for ids in batch.column("ids")]
            same = [hashlib.sha256(text).hexdigest() == digest for text, digest in zip(found, batch.column("text_sha256").to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pc.list_value_length(batch.column("ids")), batch.column("ids"), pa.array(same, pa.bool_())],
                ["doc_id", "n_tokens", "ids", "round_trip"],
            )

    return tokens.mapInArrow(run, "doc_id long, n_tokens int, ids array<int>, round_trip boolean")
