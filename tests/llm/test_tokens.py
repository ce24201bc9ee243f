"""Encoding, packing and token files against the tokenizers library."""

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from pricelake.llm import bpe, encoding, packing, token_files
from tests.llm.corpus import odd_texts, table, tokenizer, words


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    letters = ["".join(rng.choice("aabcdeinst AEIOU'.,äß\n1 ") for _ in range(rng.randint(1, 80))) for _ in range(800)]
    return odd_texts() + letters + [" ".join(words(rng, rng.randint(1, 600))) for _ in range(60)]


def library_ids(name, texts):
    library = Tokenizer.from_file(tokenizer(name))
    return [library.encode(t or "", add_special_tokens=False).ids for t in texts]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_the_librarys(name, texts):
    encoder = encoding.TextEncoder(encoding.read_tokenizer(tokenizer(name)))
    assert [np.frombuffer(encoder.encode(t), np.uint32).tolist() for t in texts] == library_ids(name, texts)


def test_words_of_plain_letters_need_no_cutting():
    encoder = encoding.TextEncoder(encoding.read_tokenizer(tokenizer("word_bpe_49k.json")))
    cut = []
    encoder.words = lambda text: cut.append(text) or [text]
    text = "Some plain words Undeinchheitie"
    assert np.frombuffer(encoder.encode(text), np.uint32).tolist() == library_ids("word_bpe_49k.json", [text])[0]
    assert cut == []


def test_backtracking_and_decoding_equal_the_librarys(spark, texts):
    name = "word_bpe_49k.json"
    docs = table(spark, texts)
    rows = bpe.encode_and_decode(docs, encoding.read_tokenizer(tokenizer(name))).collect()
    library = Tokenizer.from_file(tokenizer(name))
    got = {r["doc_id"]: (r["ids"], r["decoded"]) for r in rows}
    assert len(rows) == len(texts) + 1
    for i, ids in enumerate(library_ids(name, texts)):
        assert got[i] == (ids, library.decode(ids, skip_special_tokens=False))


def test_packing_keeps_every_token_once(spark, texts):
    name = "byte_bpe_50k.json"
    docs = table(spark, texts).repartition(3, "doc_id")
    rows = packing.pack_texts(docs, encoding.read_tokenizer(tokenizer(name)), length=256, open_windows=4).collect()
    sequences, pieces = {}, {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], len(r["ids"]) // 4))
        pieces.setdefault(r["doc_id"], []).append((r["start"], r["ids"], r["doc_tokens"]))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at and length > 0
            at += length
        assert at <= 256
    used = [sum(n for _, n in parts) for parts in sequences.values()]
    assert sum(n < 256 for n in used) <= 3  # one window per partition
    for i, ids in enumerate(library_ids(name, texts)):
        got = b"".join(p[1] for p in sorted(pieces[i]))
        assert np.frombuffer(got, np.uint32).tolist() == ids + [0]
        assert {p[2] for p in pieces[i]} == {len(ids) + 1}


def test_token_files_return_all_ids_in_order(spark, texts, tmp_path):
    name = "word_bpe_49k.json"
    docs = table(spark, texts).repartition(3, "text")
    path = f"{tmp_path}/tokens"
    token_files.write_token_files(docs, path, encoding.read_tokenizer(tokenizer(name)), end_id=2, shard_tokens=5000, partitions=4)
    rows = sorted(token_files.read_token_files(spark.read.parquet(path)).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in rows] == [None, *range(len(texts))]
    at = len(rows[0]["ids"]) // 4
    for r, ids in zip(rows[1:], library_ids(name, texts)):
        assert r["start"] == at
        assert np.frombuffer(r["ids"], np.uint32).tolist() == ids + [2]
        at += len(ids) + 1


def test_empty_tables(spark, tmp_path):
    empty = table(spark, []).where("false")
    text = encoding.read_tokenizer(tokenizer("word_bpe_49k.json"))
    assert packing.pack_texts(empty, text).count() == 0
    assert bpe.encode_and_decode(empty, text).count() == 0
    token_files.write_token_files(empty, f"{tmp_path}/none", text, end_id=2)
    assert token_files.read_token_files(spark.read.parquet(f"{tmp_path}/none")).count() == 0


def test_wavelet_matrix_answers_from_its_planes():
    ids = np.random.default_rng(2).integers(0, 40, 3000).astype(np.uint16) ** 2
    matrix = token_files.WaveletMatrix.build(ids, 11)
    assert (matrix.ids() == ids).all()
    for position in (0, 1, 511, 512, 1777, 2999):
        assert matrix.access(position) == ids[position]
    for value in (0, 1, 4, 1521, 3, 5000):
        places = np.flatnonzero(ids == value)
        assert matrix.rank(value) == len(places)
        assert matrix.rank(value, 1000) == (places < 1000).sum()
        for nth in (0, len(places) // 2, len(places) - 1):
            if len(places):
                assert matrix.select(value, nth) == places[nth]
        with pytest.raises(IndexError):
            matrix.select(value, len(places))
