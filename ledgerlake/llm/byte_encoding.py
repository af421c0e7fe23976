"""Byte-level BPE: token ids and character offsets of texts, and the way back to their bytes."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.words import texts

RANKS_FILE = "byte_bpe_50k.tiktoken"
KNOWN_BYTES = 64_000_000  # memory that each worker spends on units it has met before
STRETCH = 500_000  # characters of a long text that are taken apart at a time

def byte_characters() -> list[str]:
    """The printable character that stands for each byte in a vocabulary.

    Printable Latin-1 bytes stand for themselves, the others for the characters from U+0100 on.
    """
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(byte if byte in own else next(others)) for byte in range(256)]


def read_ranks(path: str | None = None) -> list[bytes]:
    """The bytes of every token in order of its id; without a path, of the file in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as file:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, file)}
    return [ranks[i] for i in range(len(ranks))]


def build_tokenizer(tokens: list[bytes]):
    """A byte-level tokenizer that always merges the neighbours whose joint token has the least id.

    Every pair of tokens that makes a third one is a merge, not only the pair by
    which training first made it, so the result does not depend on that history.
    """
    from tokenizers import Tokenizer, models, pre_tokenizers

    characters = byte_characters()
    names = ["".join([characters[b] for b in token]) for token in tokens]
    ids = {name: i for i, name in enumerate(names)}
    merges = [(n[:i], n[i:]) for n in names for i in range(1, len(n)) if n[:i] in ids and n[i:] in ids]
    tokenizer = Tokenizer(models.BPE(vocab=ids, merges=merges))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True)
    return tokenizer


class UnitEncoder:
    """Encodes texts through units that no token reaches across, so that a frequent unit is encoded once.

    ``unit`` finds the units of a text, ``cut`` the places where one begins
    after the first. ``encode_new`` gives the packed ids of each of some units
    that stand in one text in this order, perhaps with others between them.
    Units met before take up to about ``memory`` bytes.
    """

    def __init__(self, unit: str, cut: str, encode_new: Callable[[list[str]], list[bytes]], memory: int = KNOWN_BYTES) -> None:
        self._unit, self._cut, self._encode_new = re.compile(unit), re.compile(cut), encode_new
        self._known: dict[str, bytes] = {}
        self._memory, self._size = memory, 0

    def _learn(self, units: list[str]) -> None:
        if self._size > self._memory:
            self.forget()
        new = [unit for unit in dict.fromkeys(units) if unit not in self._known]
        if new:
            found = self._encode_new(new)
            self._known.update(zip(new, found, strict=True))
            self._size += 180 * len(new) + sum(map(len, new)) + sum(map(len, found))

    def forget(self) -> None:
        """Give back the memory of all units, so that an idle worker process is a small one."""
        self._known.clear()
        self._size = 0

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text's tokens."""
        parts, start = [b""], 0
        while start < len(text):
            cut = self._cut.search(text, start + STRETCH)
            end = cut.start() if cut else len(text)
            units = self._unit.findall(text, start, end)
            self._learn(units)
            parts += map(self._known.__getitem__, units)
            start = end
        return np.frombuffer(b"".join(parts), "<i4")


class ByteEncoder(UnitEncoder):
    """Byte-level encoding. No token reaches from a character into the white space after it: texts fall apart there."""

    def __init__(self, tokens: list[bytes], tokenizer=None, memory: int = KNOWN_BYTES) -> None:
        super().__init__(r"\s*\S+|\s+", r"(?<=\S)\s", self._encode_joined, memory)
        self._tokenizer = tokenizer or build_tokenizer(tokens)
        self._lengths = np.array([len(token) for token in tokens])

    def _encode_joined(self, units: list[str]) -> list[bytes]:
        ids = np.array(self._tokenizer.encode("".join(units), add_special_tokens=False).ids, "<i4")
        ends = np.cumsum([len(unit.encode()) for unit in units])
        cuts = (4 * np.searchsorted(np.cumsum(self._lengths[ids]), ends, "right")).tolist()
        packed = ids.tobytes()
        return [packed[i:j] for i, j in zip([0, *cuts], cuts, strict=False)]

    def spans(self, data: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and end character of every token, from the UTF-8 bytes of the text.

        Tokens that share a character, because its bytes are split, all name that character.
        """
        character = np.cumsum((data & 0xC0) != 0x80, dtype=np.int32)  # counted from 1
        ends = np.cumsum(self._lengths[ids])
        return character[ends - self._lengths[ids]] - 1, character[ends - 1]


_ENCODERS: dict[int, ByteEncoder] = {}


def _encoder(tokens: list[bytes]) -> ByteEncoder:
    """One encoder per worker process and vocabulary, so that what it has learned serves later tasks."""
    key = hash(tuple(tokens))
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = ByteEncoder(tokens)
    return _ENCODERS[key]


def _lists(values: Sequence[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, values)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate([np.zeros(0, np.int32), *values]).astype(np.int32))


def encode_bytes(docs: DataFrame, tokens: list[bytes]) -> DataFrame:
    """Token ids of every whole text: ``doc_id``, ``ids``, ``starts`` and ``ends``.

    ``starts`` and ``ends`` (exclusive) are the character positions of each token.
    Special tokens have no meaning here: their names are ordinary text. Null and
    empty texts have no tokens; every row comes back, also one without an id or
    with that of another. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokens)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark deals the work to the cores
        encoder = _encoder(shared.value)
        for whole in batches:
            for at in range(0, len(whole), 200):
                batch = whole.slice(at, 200)
                data = list(texts(batch.column("text")))
                ids = [encoder.encode(text.tobytes().decode()) for text in data]
                starts, ends = zip(*map(encoder.spans, data, ids), strict=True)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), _lists(ids), _lists(starts), _lists(ends)], ["doc_id", "ids", "starts", "ends"]
                )

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(run, "doc_id long, ids array<int>, starts array<int>, ends array<int>")


def decode_bytes(encoded: DataFrame, tokens: list[bytes]) -> DataFrame:
    """The bytes and texts of token ids: ``doc_id``, ``ids``, ``bytes`` and ``text``.

    Bytes are joined before they are read as UTF-8, so characters split over
    tokens come back whole; where ids begin or end inside a character, ``text``
    has U+FFFD for its rest. Null and empty ids give no bytes and an empty text.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(tokens)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = shared.value.__getitem__
        for whole in batches:
            for at in range(0, len(whole), 200):
                batch = whole.slice(at, 200)
                found = [b"".join(map(name, ids.values.to_numpy().tolist())) if ids.is_valid else b"" for ids in batch.column("ids")]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), batch.column("ids"), pa.array(found, pa.binary())], ["doc_id", "ids", "bytes"]
                )

    decoded = encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, bytes binary")
    return decoded.withColumn("text", F.make_valid_utf8(F.col("bytes").cast("string")))


def encoding_digests(docs: DataFrame, tokens: list[bytes]) -> DataFrame:
    """A row per document to compare encodings by: ``doc_id``, ``n_tokens``, ``ids_sha256`` and ``decoded_sha256``.

    The digests are those of the decimal ids joined by spaces, and of the bytes that the ids decode to.
    """
    decoded = decode_bytes(encode_bytes(docs, tokens), tokens)
    listed = F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary")
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(listed, 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"),
    )
