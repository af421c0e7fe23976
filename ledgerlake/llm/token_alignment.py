"""Which tokens of two tokenizers cover the same stretches of text."""

from __future__ import annotations

import hashlib
import itertools
import os
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.byte_encoding import KNOWN_BYTES, ByteEncoder, UnitEncoder, byte_characters
from ledgerlake.llm.storage import materialise
from ledgerlake.llm.words import texts

BYTE_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
BLOCK_BYTES = 1_000_000  # of text whose documents look up their links together, one document at least
_STEP = 16  # values of which one searches the whole list
_PAIR = np.int64(1 << 31)  # a pair of ids is one number: the first times this, plus the second


@dataclass(frozen=True)
class Vocabularies:
    """The files of a byte-level and of a piece vocabulary, and the bytes of every token of each."""

    byte_file: str
    piece_file: bytes
    byte_tokens: list[bytes]
    piece_tokens: list[bytes]

    @classmethod
    def load(cls, folder: str | None = None) -> Vocabularies:
        """Read both files; without a folder, from the one that TOKENIZER_DIR names."""
        import sentencepiece
        from tokenizers import Tokenizer

        folder = folder or os.environ["TOKENIZER_DIR"]
        with open(os.path.join(folder, BYTE_FILE), encoding="utf-8") as file:
            byte_file = file.read()
        with open(os.path.join(folder, PIECE_FILE), "rb") as file:
            piece_file = file.read()
        of_character = {c: i for i, c in enumerate(byte_characters())}
        names = {i: name for name, i in Tokenizer.from_str(byte_file).get_vocab().items()}
        byte_tokens = [bytes(of_character[c] for c in names[i]) for i in range(len(names))]
        model, piece_tokens = sentencepiece.SentencePieceProcessor(model_proto=piece_file), []
        for i in range(model.vocab_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                piece_tokens.append(bytes([int(piece[3:5], 16)]))
            else:
                ordinary = not (model.is_control(i) or model.is_unknown(i))
                piece_tokens.append(piece.replace("▁", " ").encode() if ordinary else b"")
        if any(b" " in token.lstrip(b" ") for token in piece_tokens):
            raise ValueError("a piece has a space behind another character, so texts can't be taken apart before spaces")
        return cls(byte_file, piece_file, byte_tokens, piece_tokens)

    def encoders(self) -> tuple[UnitEncoder, UnitEncoder]:
        """An encoder of each kind, for texts that begin with the space that both put in front."""
        import sentencepiece
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(self.byte_file)
        tokenizer.encode_special_tokens = True
        model = sentencepiece.SentencePieceProcessor(model_proto=self.piece_file)
        space = [model.piece_to_id("▁")]

        def pieces(units: list[str]) -> list[bytes]:  # the model puts back the space that is cut off here
            found = model.encode([unit[1:] for unit in units], num_threads=1)
            return [array("i", ids or space).tobytes() for ids in found]

        return (
            ByteEncoder(self.byte_tokens, tokenizer, KNOWN_BYTES // 2),
            UnitEncoder(r" *[^ ]+| +", r"(?<=[^ ]) ", pieces, KNOWN_BYTES // 2),
        )


def gallop(wanted: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For each of some ascending values the first place in ascending ``ends`` with no smaller value.

    Every ``_STEP``-th value searches first: it starts where it would stand if both
    lists ran evenly, steps away in doubling strides until the place lies between two
    bounds, and halves what is between them. The values behind it find their bounds
    in its place and the next one's. The last end is no smaller than any value.
    """
    marks = wanted[::_STEP]
    low = np.arange(len(marks)) * len(ends) // max(1, len(marks))
    high, stride = low.copy(), 1
    while (back := (low > 0) & (ends[low - 1] >= marks)).any():
        high = np.where(back, low - 1, high)
        low, stride = np.where(back, np.maximum(low - stride, 0), low), 2 * stride
    stride = 1
    while (on := ends[high] < marks).any():
        low = np.where(on, high + 1, low)
        high, stride = np.where(on, np.minimum(high + stride, len(ends) - 1), high), 2 * stride
    places = _halved(marks, ends, low, high)
    bounds = np.append(places, len(ends) - 1)
    return _halved(wanted, ends, *(np.repeat(side, _STEP)[: len(wanted)] for side in (bounds[:-1], bounds[1:])))


def _halved(wanted: np.ndarray, ends: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The place of each value between its bounds, halving what is between them; found values drop out."""
    low, high = low.copy(), high.copy()
    todo = np.flatnonzero(low < high)
    while len(todo):
        first, last = low[todo], high[todo]
        middle = (first + last) >> 1
        less = ends[middle] < wanted[todo]
        low[todo], high[todo] = first, last = np.where(less, middle + 1, first), np.where(less, last, middle)
        todo = todo[first < last]
    return low


def shared_ends(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many tokens of each kind end up to each place where both have an end; the shorter list is searched for in the longer."""
    if len(first) > len(second):
        return shared_ends(second, first)[::-1]
    at = gallop(first, second)
    both = np.flatnonzero(second[at] == first) if len(first) else np.zeros(0, np.int64)
    return both + 1, at[both] + 1


_ENCODERS: dict[int, tuple[UnitEncoder, UnitEncoder]] = {}


def _encoders(vocabularies: Vocabularies) -> tuple[UnitEncoder, UnitEncoder]:
    key = hash((vocabularies.byte_file, vocabularies.piece_file))
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = vocabularies.encoders()
    return _ENCODERS[key]


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Runs of rows with about ``BLOCK_BYTES`` of text, one row at least."""
    start = total = 0
    for i, size in enumerate(pc.binary_length(batch.column("text")).fill_null(0).to_pylist()):
        if total and total + size > BLOCK_BYTES:
            yield batch.slice(start, i - start)
            start, total = i, 0
        total += size
    if start < len(batch):
        yield batch.slice(start)


def _aligned(vocabularies: Vocabularies, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark deals the work to the cores
    encode_a, encode_b = _encoders(vocabularies)
    bytes_of = vocabularies.piece_tokens.__getitem__
    a_lengths, b_lengths = (np.array([len(t) for t in v]) for v in (vocabularies.byte_tokens, vocabularies.piece_tokens))
    none = np.zeros(0, np.int32)
    for batch in itertools.chain.from_iterable(map(_slices, batches)):
        in_a, in_b = [none], [none]
        for data in texts(batch.column("text")):
            text = b" " + data.tobytes()
            ids = encode_b.encode(text.decode()) if len(data) else none
            whole = len(data) and b"".join(map(bytes_of, ids.tolist())) == text
            in_a.append(encode_a.encode(text.decode()) if whole else none)
            in_b.append(ids if whole else none)
        # Texts begin and end together in both lists, so one search serves all of them.
        a, b = np.concatenate(in_a), np.concatenate(in_b)
        a_rows, b_rows = (np.cumsum([len(ids) for ids in kind]) for kind in (in_a, in_b))
        a_cuts, b_cuts = shared_ends(np.cumsum(a_lengths[a]), np.cumsum(b_lengths[b]))
        rows = np.searchsorted(a_cuts, a_rows, "right")
        columns = ((a_rows, a), (b_rows, b), (rows, np.diff(a_cuts, prepend=0)), (rows, np.diff(b_cuts, prepend=0)))
        lists = [pa.ListArray.from_arrays(offsets.astype(np.int32), values.astype(np.int32)) for offsets, values in columns]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *lists], ["doc_id", "a", "b", "a_sizes", "b_sizes"])


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def align_tokens(docs: DataFrame, vocabularies: Vocabularies) -> DataFrame:
    """Encode every whole text by both vocabularies and group the tokens that cover the same bytes.

    Returns ``doc_id``, the token ids ``a`` (byte-level) and ``b`` (pieces), and
    the groups in order: ``a_sizes`` and ``b_sizes`` say how many tokens of each
    kind a group has. A group ends wherever tokens of both kinds end.

    Null and empty texts have no tokens, nor have texts that one vocabulary does
    not give back byte by byte. Every row comes back, also one without an id or
    with that of another; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabularies)
    schema = "doc_id long, a array<int>, b array<int>, a_sizes array<int>, b_sizes array<int>"
    return _texts(docs).mapInArrow(lambda batches: _aligned(shared.value, batches), schema)


def _flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All values of a list column, and where each row's begin and end."""
    offsets = column.offsets.to_numpy()
    return column.values.to_numpy()[offsets[0] : offsets[-1]].astype(np.int64), offsets - offsets[0]


def _counted(keys: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys, and the sum of ``times`` of each."""
    distinct, of = np.unique(keys, return_inverse=True)
    return distinct, np.bincount(of, times, len(distinct)).astype(np.int64)


def _ranges(sizes: np.ndarray) -> np.ndarray:
    """0 to n-1 for every n of ``sizes``, one after the other."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def linked_pairs(a: np.ndarray, b: np.ndarray, a_sizes: np.ndarray, b_sizes: np.ndarray, of: np.ndarray):
    """The pairs of ids linked in each document: (document, pair, links), ordered by both.

    ``of`` names each group's document. A token's links are all tokens of the
    other kind in its group; ids that a group repeats are counted before they are paired.
    """
    groups = np.arange(len(a_sizes))
    ids_a, times_a = _counted(np.repeat(groups, a_sizes) * _PAIR + a, np.ones(len(a)))
    ids_b, times_b = _counted(np.repeat(groups, b_sizes) * _PAIR + b, np.ones(len(b)))
    group_a, many = ids_a // _PAIR, np.bincount(ids_b // _PAIR, minlength=len(groups))
    reach = many[group_a]  # different ids of the other kind that each id meets
    left = np.repeat(np.arange(len(ids_a)), reach)
    right = np.repeat((np.cumsum(many) - many)[group_a], reach) + _ranges(reach)
    pairs, documents = ids_a[left] % _PAIR * _PAIR + ids_b[right] % _PAIR, of[group_a[left]]
    order = np.lexsort((pairs, documents))
    pairs, documents, times = pairs[order], documents[order], (times_a[left] * times_b[right])[order]
    new = np.flatnonzero(np.diff(pairs, prepend=-1) | np.diff(documents, prepend=-1))
    return documents[new], pairs[new], np.add.reduceat(times, new) if len(new) else times


_LINKED = (
    "block long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
    "places binary, times binary, pairs array<long>, held array<int>"
)


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest and links of every document, as places in the list of pairs that the first row of its batch has."""
    block, names = TaskContext.get().partitionId() << 32, np.zeros(0, object)
    for batch in batches:
        (a, a_rows), (b, b_rows), (a_sizes, rows), (b_sizes, _) = (_flat(batch.column(c)) for c in ("a", "b", "a_sizes", "b_sizes"))
        n, n_groups = len(batch), np.diff(rows)
        documents, pairs, times = linked_pairs(a, b, a_sizes, b_sizes, np.repeat(np.arange(n), n_groups))
        distinct, places, held = np.unique(pairs, return_inverse=True, return_counts=True)
        ends = np.searchsorted(documents, np.arange(n + 1))

        # The text of all groups: ids followed by the mark that comes after them, in the order of the tokens.
        parts = np.empty(len(a) + len(b), np.int64)
        before_b = np.repeat(np.cumsum(a_sizes), b_sizes)
        parts[np.arange(len(a)) + np.repeat(np.cumsum(b_sizes) - b_sizes, a_sizes)] = a * 4
        parts[np.arange(len(b)) + before_b] = b * 4
        closes = np.cumsum(a_sizes + b_sizes) - 1
        parts[closes - b_sizes] += 1
        parts[closes] += 2
        if len(parts) and parts.max() >= len(names):
            ids = range(int(parts.max()) // 4 + 1)
            names = np.array([f"{i}{mark}" for i in ids for mark in (",", "|", ";", "")], object)
        digests = []
        for i in range(n):
            text = "".join(names[parts[a_rows[i] + b_rows[i] : a_rows[i + 1] + b_rows[i + 1]]])
            digests.append(hashlib.sha256(text[:-1].encode()).hexdigest() if text else "")

        links = np.add.reduceat(np.append(a_sizes * b_sizes, 0), rows[:-1]) * (n_groups > 0) if n else n_groups
        cut = lambda values, kind, ends=ends: [values[i:j].astype(kind).tobytes() for i, j in zip(ends, ends[1:], strict=False)]
        yield pa.RecordBatch.from_pydict({
            "block": pa.array([block] * n, pa.int64()), "doc_id": batch.column("doc_id"), "n_a": np.diff(a_rows).astype(np.int64),
            "n_b": np.diff(b_rows).astype(np.int64), "n_groups": n_groups.astype(np.int64), "n_links": links.astype(np.int64),
            "groups_sha256": pa.array(digests, pa.string()), "places": pa.array(cut(places, "<i4"), pa.binary()),
            "times": pa.array(cut(times, "<i8"), pa.binary()), "pairs": pa.array([distinct, *[None] * (n - 1)], pa.list_(pa.int64())),
            "held": pa.array([held.astype(np.int32), *[None] * (n - 1)], pa.list_(pa.int32())),
        })
        block += 1


def pair_counts(linked: DataFrame) -> DataFrame:
    """How many documents hold each pair of ids linked: ``pair``, ``documents``, and ``best`` for the most of its first id.

    ``linked`` has the ``pairs`` of blocks of documents and how many ``held`` each.
    """
    listed = linked.where("pairs is not null").select(F.explode(F.arrays_zip("pairs", "held")).alias("of"))
    counts = materialise(listed.groupBy(F.col("of.pairs").alias("pair")).agg(F.sum("of.held").alias("documents")))
    first = F.shiftright("pair", 31)
    most = counts.groupBy(first.alias("first")).agg(F.max("documents").alias("most"))
    # One row per id of a vocabulary.
    joined = counts.join(F.broadcast(most), first == F.col("first"))
    return joined.select("pair", "documents", (F.col("documents") == F.col("most")).alias("best"))


def _summed(documents: pd.DataFrame, counts: pd.DataFrame) -> pd.DataFrame:
    """Sums over the links of one block's documents."""
    held, best = np.zeros(len(counts), np.int64), np.zeros(len(counts), np.int64)
    held[counts["place"]], best[counts["place"]] = counts["documents"], counts["best"]
    sums = []
    for places, times in zip(documents["places"], documents["times"], strict=True):
        places, times = np.frombuffer(places, "<i4"), np.frombuffer(times, "<i8")
        sums.append((int(times @ best[places]), int(times @ held[places])))
    out = documents.drop(columns=["block", "places", "times"])
    out["n_best"], out["count_sum"] = zip(*sums, strict=True)
    return out


def alignment_report(docs: DataFrame, vocabularies: Vocabularies) -> DataFrame:
    """How the tokens of every document line up, and how usual its links are in the whole corpus.

    Returns ``doc_id``, the numbers of tokens (``n_a``, ``n_b``), of groups and
    of links (all pairs of tokens within a group), ``n_best`` (links whose pair
    of ids stands in more documents than, or as many as, any other pair of its
    first id), ``count_sum`` (documents with the pair, summed over the links) and
    ``groups_sha256``, the digest of the groups written as ``1,2|3;4|5``.
    Documents without tokens have zeros and an empty digest.

    Documents look their pairs up in blocks: a block asks once for a pair that
    many of its documents have, and no task gets all rows of a frequent pair.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabularies)
    linked = materialise(_texts(docs).mapInArrow(lambda batches: _links(_aligned(shared.value, batches)), _LINKED))
    counts = materialise(pair_counts(linked))
    asked = linked.where("pairs is not null").select(F.col("block").alias("asking"), F.posexplode("pairs").alias("place", "pair"))
    answers = asked.join(counts, "pair").select("asking", "place", "documents", "best")
    documents = linked.drop("pairs", "held")
    schema = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, n_best long, count_sum long"
    found = documents.groupBy("block").cogroup(answers.groupBy("asking")).applyInPandas(_summed, schema)
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
