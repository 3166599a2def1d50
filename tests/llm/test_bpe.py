"""Test that speculative BPE encoding produces exactly the same token IDs as the tokenizers library."""

import hashlib
import json
import random
from itertools import pairwise, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tenderlake.llm.batches import unpack_binary
from tenderlake.llm.bpe import Encoder, MergeTable, decode_ids, encode_texts
from tenderlake.llm.queries import bpe_round_trip
from tenderlake.llm.vocabulary import load_vocabulary
from tests.compare import assert_rows, run_sql, to_tuples
from tests.llm.corpus import make_documents_df, generate_text, table

TEXT_FRAGMENTS = [
    *" \n\t\xa0\x1c\x85'aé中😀1²",
    "'s",
    "'ll",
    "re",
    "<|",
    "<|endoftext|>",
]


def as_lists(ids, offsets):
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


def reference_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def as_bytes(ids):
    return np.array(ids, "<u4").tobytes()


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return Encoder(vocabulary)


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=4), max_size=12
        ).map("".join),
        max_size=6,
    )
)
def test_batch_encoding_matches_reference_tokenizer(encoder, tokenizer, texts):
    assert as_lists(*encoder.encode(pa.array(texts, pa.string()))) == [
        reference_token_ids(tokenizer, text) for text in texts
    ]


def test_verify_accepts_correct_and_rejects_incorrect_proposals(encoder, vocabulary):
    words = [f" {word}".encode() for word in generate_text(0, 3000).split()] + [
        b"=" * size for size in range(1, 70)
    ]
    tokens, offsets = encoder.propose(*unpack_binary(pa.array(words)))
    merges = MergeTable(vocabulary)
    is_correct = [
        proposal == merges.apply_to_one(word)
        for proposal, word in zip(as_lists(tokens, offsets), words)
    ]
    assert (
        encoder.verify(tokens, offsets).tolist() == is_correct
        and 0.1 < np.mean(is_correct) < 0.9
    )


def test_rejects_tokens_unreachable_by_merges(vocabulary_path, tmp_path):
    config = json.loads(Path(vocabulary_path).read_text())
    merges = [
        ["a", "b"],
        ["b", "c"],
        ["a", "bc"],
        ["a", "a"],
        ["abc", "a"],
        ["aa", "a"],
        ["c", "c"],
        ["cc", "cc"],
    ]
    byte_vocab = {
        symbol: token_id
        for symbol, token_id in config["model"]["vocab"].items()
        if token_id < 256
    }
    config["model"] |= {
        "merges": merges,
        "vocab": byte_vocab
        | {a + b: token_id for token_id, (a, b) in enumerate(merges, 256)},
    }
    path = tmp_path / "small.json"
    path.write_text(json.dumps(config | {"added_tokens": []}))
    texts = [
        "".join(letters)
        for size in range(1, 8)
        for letters in product("abc", repeat=size)
    ]
    reference_tokenizer = Tokenizer.from_file(str(path))
    actual = as_lists(*Encoder(load_vocabulary(str(path))).encode(pa.array(texts)))
    assert actual == [reference_token_ids(reference_tokenizer, text) for text in texts]

    path.write_text(json.dumps(config | {"normalizer": {"type": "NFC"}}))
    with pytest.raises(ValueError, match="plain byte-level"):
        load_vocabulary(str(path))


def test_edge_case_rows_round_trip(spark, vocabulary, tokenizer):
    long_word = "".join(random.Random(0).choices("abcdefgh", k=50_000))
    rows = [
        (1, None),
        (2, ""),
        (None, "a\0b"),
        (3, long_word),
        (4, " " * 30_001),
        (5, generate_text(5, 400_000)),
        (2, ""),
    ]
    encoded = encode_texts(make_documents_df(spark, rows), vocabulary)
    expected = [
        (doc_id, as_bytes(reference_token_ids(tokenizer, text)), text or "")
        for doc_id, text in rows
    ]
    assert_rows(
        decode_ids(encoded, vocabulary, keep=["doc_id", "ids"]), expected, ordered=True
    )
    assert (
        decode_ids(
            encode_texts(make_documents_df(spark, []), vocabulary), vocabulary
        ).count()
        == 0
    )


def test_invalid_utf8_is_encoded_as_replacement_character(spark, vocabulary):
    invalid_df = spark.sql("SELECT 1 AS doc_id, cast(X'61FF62' AS string) AS text")
    assert_rows(
        decode_ids(encode_texts(invalid_df, vocabulary), vocabulary), [(1, "a\ufffdb")]
    )


def test_decoding_arbitrary_ids_matches_reference_tokenizer(
    spark, vocabulary, tokenizer
):
    rng = random.Random(0)
    id_lists = [rng.choices([*range(90, 260), 50256, 70_000], k=12) for _ in range(200)]
    encoded = table(
        spark,
        [(None, None), *enumerate(map(as_bytes, id_lists))],
        "doc_id long, packed binary",
    )
    decoded = decode_ids(encoded.withColumn("ids", encoded["packed"]), vocabulary)
    assert_rows(
        decoded,
        [
            (None, ""),
            *enumerate(tokenizer.decode_batch(id_lists, skip_special_tokens=False)),
        ],
    )


def test_sample_corpus_digests_match_reference_tokenizer(spark, data_dir, tokenizer):
    lake_dir, expected = str(data_dir / "sf0.001"), []
    for doc_id, text in to_tuples(
        run_sql("SELECT doc_id, text FROM documents", lake_dir)
    ):
        ids = reference_token_ids(tokenizer, text)
        expected.append(
            (
                doc_id,
                len(ids),
                *(
                    hashlib.sha256(value).hexdigest()
                    for value in (as_bytes(ids), text.encode())
                ),
            )
        )
    assert_rows(bpe_round_trip(spark, lake_dir), expected)
