"""Byte-pair encoding against a public implementation, and back to the same texts."""

import base64
import os
import random

import pytest
import regex
import tiktoken

from tallybook.llm import byte_pairs
from tallybook.llm.byte_pairs import decode_tokens, encode_texts


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def reference(vocabulary):
    with open(vocabulary, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("test", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def _texts():
    # Made-up texts: odd signs, long words without a place to cut, long runs, and names of special tokens.
    rng = random.Random(5)
    mixed = ["".join(rng.choice("abé01 xyz中文—-\n\t🙂") for _ in range(200)) for _ in range(200)]
    letters = "".join(rng.choice("abcdefghijklmnopqrstuvwxyzABCXYZ") for _ in range(5_000))
    return mixed + [letters, "a" * 4_321, "ab" * 500 + " " * 3_000, "-" * 65, "<|endoftext|>", "it's we'll", "", None, " ", "it's we'll"]


def test_ids_equal_the_public_implementation(spark, vocabulary, reference):
    rows = list(enumerate(_texts()))
    docs = spark.createDataFrame([(k, text, "x") for k, text in rows], "doc_id long, text string, token_ids string")
    got = decode_tokens(encode_texts(docs, vocabulary), vocabulary).collect()
    assert len(got) == len(rows)
    for row in got:
        text = rows[row.doc_id][1] or ""
        ids = [int.from_bytes(row.token_ids[k : k + 4], "little") for k in range(0, len(row.token_ids), 4)]
        assert ids == reference.encode_ordinary(text), text[:50]
        assert row.decoded.decode() == text


def test_texts_in_parts_and_forgotten_words_change_nothing(vocabulary, reference, monkeypatch):
    for name, value in {"LONG_TEXT": 10, "WORDS_AT_ONCE": 3, "KEPT_WORDS": 5, "TOKENS_AT_ONCE": 4}.items():
        monkeypatch.setattr(byte_pairs, name, value)
    texts = [text or "" for text in _texts()[-60:]]
    codec = byte_pairs._Codec(byte_pairs._read(vocabulary))
    encoded = codec.encode(texts, regex.compile(byte_pairs.SPLIT_PATTERN))
    assert [len(ids) // 4 for ids in encoded] == [len(reference.encode_ordinary(text)) for text in texts]
    assert [text.decode() for text in codec.decode(encoded)] == texts


def test_unknown_ids_and_empty_tables(spark, vocabulary):
    assert encode_texts(spark.createDataFrame([], "doc_id long, text string"), vocabulary).count() == 0
    unknown = spark.createDataFrame([(1, bytearray(b"\xff\xff\xff\x00"))], "doc_id long, token_ids binary")
    with pytest.raises(Exception, match="not in the vocabulary"):
        decode_tokens(unknown, vocabulary).collect()
