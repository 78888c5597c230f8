"""Token ids, counts and files against the tokenizers library."""

import os
import random
import zlib

import numpy as np
import pytest

from gaugeworks.llm import elias_fano
from gaugeworks.llm.encoding import encoder
from gaugeworks.interim import shared_folder
from gaugeworks.llm.token_counts import ChunkCounter, token_counts
from gaugeworks.llm.token_files import Block, read_token_files, write_block, write_token_files
from gaugeworks.llm.tree_encoding import TreeEncoder, encode_decode

PARTS = [" ", "  ", "\n", "\t", " ", "\x1c", "\x85", "\x00", "a", "Bé", "'s", "'", "é", "1", "23", "<|endoftext|>", "!", "..", "Σ", "İ", "字", "<|startoftext|>", "😀", "ß", "_", "\r\n", "the", "tion"]


def odd_texts(n=4000):
    """Random mixes and long unsplit runs, made up for the test."""
    rng = random.Random(4)
    mixed = ["".join(rng.choice(PARTS) for _ in range(rng.randrange(16))) for _ in range(n)]
    kinds = (["a", "th", "ing", "X"], ["-", "=", "."], ["1", "0"], [" ", "\n"], ["字", "é", "😀"])
    return mixed + ["".join(rng.choice(k) for _ in range(rng.randrange(300))) for k in kinds for _ in range(60)]


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_equal_the_library(folder, name):
    tokens, texts = encoder(os.path.join(folder, name)), odd_texts()
    assert tokens.kind != "whole"
    assert tokens.encode(texts) == tokens.by_library(texts)


def test_trees_and_chunks_equal_the_library(folder):
    tokens, texts = encoder(os.path.join(folder, "byte_bpe_50k.json")), odd_texts()
    expected = tokens.by_library(texts)
    tree, counter = TreeEncoder(tokens, 8), ChunkCounter(tokens, 40, 8)
    assert tree.encode(texts) == expected
    assert [counter.count(t) for t in texts] == [len(x) // 4 for x in expected]
    assert [tree.decode(x) for x in expected] == [tokens.tokenizer.decode(memoryview(x).cast("I").tolist(), skip_special_tokens=False) for x in expected]


def test_elias_fano_round_trip():
    rng = np.random.default_rng(5)
    for top in (1, 7, 10**4, 10**12):
        for n in (0, 1, 2, 700):
            numbers = np.sort(rng.integers(0, top, n))
            code = elias_fano.EliasFano(elias_fano.encode(numbers))
            assert code.all().tolist() == numbers.tolist()
            assert [code.select(k) for k in range(0, n, 13)] == numbers[::13].tolist()
            with pytest.raises(IndexError):
                code.select(n)


def test_block_finds_a_document():
    block = Block(write_block(0, 0, [None, -3, 5], [b"\1\0\0\0", b"", b"\2\0\1\0\3\0\0\0"]) + b"\n")
    assert [block.document(k).tolist() for k in range(3)] == [[1], [], [65538, 3]]
    assert (block.doc_ids.all() + block.first).tolist() == [-3, 5]


def test_token_files_round_trip(spark, folder):
    path = os.path.join(folder, "word_bpe_49k.json")
    rows = [(7, "Hello there"), (-2, None), (7, "Hello there"), (3, ""), (None, "no id"), (10, "x " * 5000)]
    files = shared_folder(spark, "token-test")
    write_token_files(spark.createDataFrame(rows, "doc_id bigint, text string"), path, files, end_id=2)
    expected, start = [], 0
    for key, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        ids = encoder(path).by_library([text or ""])[0] + (2).to_bytes(4, "little")
        expected.append((key, start, len(ids) // 4, zlib.crc32(ids)))
        start += len(ids) // 4
    assert sorted(map(tuple, read_token_files(spark, files).collect()), key=str) == sorted(expected, key=str)


def test_empty_tables_and_nulls(spark, folder):
    path = os.path.join(folder, "byte_bpe_50k.json")
    docs = spark.createDataFrame([(1, None, "kept"), (1, None, "kept")], "doc_id bigint, text string, token_ids string")
    assert [tuple(r) for r in token_counts(docs, path).collect()] == [(1, 0, 0, False)] * 2
    assert [(r.doc_id, r.token_ids, r.decoded_text) for r in encode_decode(docs, path).collect()] == [(1, b"", "")] * 2
    assert token_counts(docs.limit(0), path).count() == 0
    files = shared_folder(spark, "token-test")
    write_token_files(docs.limit(0), path, files, end_id=2)
    assert read_token_files(spark, files).count() == 0
