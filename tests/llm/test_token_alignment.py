"""Alignment of two tokenizers against plain Python. All texts are made up."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from ledgerlake.llm import token_alignment as alignment

ODD = [None, "", " ", "  two  spaces ", "東京 😀😀 naïve\n\n\ttab", "a ▁ literal mark", "<|endoftext|><s>", "=" * 3000, "xyz " * 20_000]


@pytest.fixture(scope="module")
def vocabularies():
    return alignment.Vocabularies.load()


def expected(texts, vocabularies):
    """The report in plain Python, from the libraries' own encodings of whole texts."""
    import sentencepiece
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, alignment.BYTE_FILE))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, alignment.PIECE_FILE))
    found, held = [], Counter()
    for text in texts:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        spelt = [b"".join(names[i] for i in ids) for names, ids in ((vocabularies.byte_tokens, a), (vocabularies.piece_tokens, b))]
        if text and spelt != [(" " + text).encode()] * 2:
            a, b = [], []
        groups, i, j, end_a, end_b = [], 0, 0, 0, 0
        start = (0, 0)
        while i < len(a) or j < len(b):
            if end_a <= end_b:
                end_a, i = end_a + len(vocabularies.byte_tokens[a[i]]), i + 1
            else:
                end_b, j = end_b + len(vocabularies.piece_tokens[b[j]]), j + 1
            if end_a == end_b:
                groups.append((a[start[0] : i], b[start[1] : j]))
                start = i, j
        links = Counter((x, y) for p, q in groups for x in p for y in q)
        held.update(set(links))
        found.append((a, b, groups, links))
    most = Counter()
    for (x, _), n in held.items():
        most[x] = max(most[x], n)
    rows = []
    for a, b, groups, links in found:
        listed = ";".join(",".join(map(str, p)) + "|" + ",".join(map(str, q)) for p, q in groups)
        rows.append((len(a), len(b), len(groups), links.total(), sum(n for k, n in links.items() if held[k] == most[k[0]]),
                     sum(n * held[k] for k, n in links.items()), hashlib.sha256(listed.encode()).hexdigest() if listed else ""))
    return rows


def test_report_matches_plain_python(spark, monkeypatch, vocabularies):
    rng, texts = random.Random(3), list(ODD)
    for _ in range(300):
        letters = rng.choice(["ab ", "aehlo 's\n", "é東😀a ", "=-*# ", "0123 a", "the and of in "])
        texts.append("".join(rng.choices(letters, k=rng.randint(1, 80))))
    texts += texts[20:40]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, block string").repartition(3)
    got = {r.doc_id: tuple(r[1:]) for r in alignment.alignment_report(docs, vocabularies).collect()}
    assert [got[i] for i in range(len(texts))] == expected(texts, vocabularies)


def test_links_are_all_pairs_of_a_group():
    rng = np.random.default_rng(5)
    a_sizes, b_sizes = rng.integers(1, 4, 50), rng.integers(1, 4, 50)
    a, b = rng.integers(0, 3, a_sizes.sum()), rng.integers(0, 3, b_sizes.sum())
    of = np.sort(rng.integers(0, 4, 50))
    plain, i, j = Counter(), 0, 0
    for n, m, document in zip(a_sizes, b_sizes, of, strict=True):
        plain.update((int(document), int(x) * 2**31 + int(y)) for x in a[i : i + n] for y in b[j : j + m])
        i, j = i + n, j + m
    found = alignment.linked_pairs(a, b, a_sizes, b_sizes, of)
    assert {(d, p): n for d, p, n in zip(*(x.tolist() for x in found), strict=True)} == plain


def test_long_texts_are_blocks_of_their_own():
    texts = [None, "", "a" * 400_000, "b" * 700_000, "c" * 2_000_000, "d"]
    batch = pa.RecordBatch.from_pydict({"text": pa.array(texts)})
    assert [len(part) for part in alignment._slices(batch)] == [3, 1, 1, 1]


def test_galloping_finds_the_first_end_that_is_no_smaller():
    rng = np.random.default_rng(2)
    for _ in range(500):
        ends = np.unique(rng.integers(0, rng.choice([10, 300, 10**6]), rng.integers(1, 80)))
        wanted = np.unique(rng.integers(0, ends[-1] + 1, rng.integers(0, 80)))
        assert alignment.gallop(wanted, ends).tolist() == np.searchsorted(ends, wanted).tolist()


def test_rows_without_ids_and_empty_tables(spark, vocabularies):
    docs = spark.createDataFrame([(None, "one two"), (1, "one two"), (1, "one two")], "doc_id long, text string")
    got = sorted(tuple(r[1:]) for r in alignment.alignment_report(docs, vocabularies).collect())
    assert got == sorted(expected(["one two"] * 3, vocabularies))
    assert alignment.alignment_report(docs.where("false"), vocabularies).count() == 0
