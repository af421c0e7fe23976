"""Byte-level encoding against another library that reads the same ranks. All texts are made up."""

import hashlib
import random

import pytest
import tiktoken

from ledgerlake.llm import byte_encoding

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ODD = [None, "", " ", "\n\n a", "it's  two\t \x1c\x85 　", "<|endoftext|>", "東京 😀😀 naïve", "one\n" * 30_000, "xyz" * 40_000]


@pytest.fixture(scope="module")
def tokens():
    return byte_encoding.read_ranks()


@pytest.fixture(scope="module")
def other(tokens):
    ranks = {token: i for i, token in enumerate(tokens)}
    return tiktoken.Encoding("other", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def test_random_texts_have_the_same_ids(monkeypatch, tokens, other):
    monkeypatch.setattr(byte_encoding, "STRETCH", 7)
    encoder, rng = byte_encoding.ByteEncoder(tokens, memory=20_000), random.Random(1)
    for _ in range(5000):
        letters = rng.choice(["ab", "aehlo ' s\n", "\n \t\r", "é東😀a ", "=-*# ", "0123 a", "\x1c a\x85 　b", "ThEin g"])
        text = "".join(rng.choices(letters, k=rng.randint(0, 60)))
        assert encoder.encode(text).tolist() == other.encode_ordinary(text), repr(text)


def test_whole_rows_encode_and_decode(spark, tokens, other):
    rows = [(i, text, "x", [1]) for i, text in enumerate(ODD)] + [(None, "no id", "x", [1]), (3, ODD[3], "x", [1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, bytes string, ids array<int>")
    encoded = byte_encoding.encode_bytes(docs, tokens)
    got = encoded.collect()
    assert sorted((r.doc_id, r.ids) for r in got if r.doc_id is not None) == sorted(
        (i, other.encode_ordinary(t or "")) for i, t, *_ in rows if i is not None
    )
    for r in got:
        text = "no id" if r.doc_id is None else ODD[r.doc_id] or ""
        for token, first, end in zip(r.ids, r.starts, r.ends, strict=True):
            assert tokens[token] in text[first:end].encode()
    decoded = {r.doc_id: r.text for r in byte_encoding.decode_bytes(encoded, tokens).collect()}
    assert decoded == {None: "no id"} | {i: t or "" for i, t in enumerate(ODD)}
    for r in byte_encoding.encoding_digests(docs, tokens).where("doc_id is not null").collect():
        ids = other.encode_ordinary(ODD[r.doc_id] or "")
        assert r[1:] == (len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(),
                         hashlib.sha256((ODD[r.doc_id] or "").encode()).hexdigest())


def test_ids_that_begin_inside_a_character(spark, tokens, other):
    ids = other.encode_ordinary("a😀b")
    part = spark.createDataFrame([(1, ids[:2]), (2, ids[2:]), (3, None)], "doc_id long, ids array<int>")
    got = {r.doc_id: (bytes(r.bytes), r.text) for r in byte_encoding.decode_bytes(part, tokens).collect()}
    assert got[1][0] + got[2][0] == "a😀b".encode() and got[3] == (b"", "")
    assert got[1][1].rstrip("�") == "a" and got[2][1].lstrip("�") == "b"


def test_an_empty_table(spark, tokens):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert byte_encoding.encoding_digests(none, tokens).count() == 0
