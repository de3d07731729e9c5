"""Test BPE encoding and decoding against the tokenizers library run on unsplit texts."""

import hashlib
import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from recfeat.llm import bpe, queries
from tests.llm.support import DOCS_SCHEMA, make_df, sample_rows
from tests.support import assert_rows, get_sample_data_dir

TOKENIZER_DEFINITION = Path(
    os.environ["TOKENIZER_DIR"], bpe.DEFAULT_TOKENIZER
).read_text(encoding="utf-8")
LIBRARY = Tokenizer.from_str(TOKENIZER_DEFINITION)
CODEC = bpe.Codec()
EDGE_CASE_CHARS = [*" \n\t\r\x0b\x1c\x85\xa0\u2009\u2029\u3000'!.,<|>\0aZé9²中😀\u0301"]
EDGE_CASE_CHARS += ["'s", "'ll", "  ", "\n\n", "<|endoftext|>"]


def encode_with_reference_tokenizer(text):
    return np.array(
        LIBRARY.encode(text or "", add_special_tokens=False).ids, "<u4"
    ).tobytes()


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(
            st.sampled_from(EDGE_CASE_CHARS) | st.text(max_size=3), max_size=25
        ).map("".join),
        max_size=6,
    )
)
def test_splitting_preserves_token_ids(texts):
    ids = CODEC.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [encode_with_reference_tokenizer(text) for text in texts]
    assert CODEC.decode(ids).to_pylist() == texts


def test_all_edge_case_triples_match_reference():
    texts = [
        first + second + third
        for first in EDGE_CASE_CHARS
        for second in EDGE_CASE_CHARS
        for third in EDGE_CASE_CHARS
    ]
    assert CODEC.encode(pa.array(texts)).to_pylist() == [
        encode_with_reference_tokenizer(text) for text in texts
    ]


def test_unicode_and_repeated_letters_match_reference():
    letters = [letter for letter in map(chr, range(0x110000)) if letter.isalpha()]
    texts = [
        " a".join(letters[::7]),
        " ".join("a" * length + "n" * length for length in range(40)),
    ]
    assert CODEC.encode(pa.array(texts)).to_pylist() == [
        encode_with_reference_tokenizer(text) for text in texts
    ]


def test_splits_text_at_word_boundaries():
    assert np.flatnonzero(
        CODEC.cuts(np.frombuffer(b"One two, three", np.uint8))
    ).tolist() == [0, 3, 7, 8, 14]


def test_round_trips_edge_case_rows_and_multi_segment_texts(spark):
    long_text = "Üben, 中文 isn't  \n\n hard <|endoftext|> " * 300
    rows = [
        (1, None),
        (2, ""),
        (None, long_text),
        (3, long_text),
        (3, long_text),
        (3, "x" * 9000),
        (4, "a"),
        (4, "a"),
    ]
    docs_df = make_df(
        spark, rows, DOCS_SCHEMA, clashing="ids decoded segment digest copies"
    )
    encoded_df = bpe.encode(docs_df, round_trip=True, segment_bytes=500)
    assert_rows(
        encoded_df,
        [
            (doc_id, encode_with_reference_tokenizer(text), text or "")
            for doc_id, text in rows
        ],
    )
    assert bpe.encode(docs_df.limit(0)).isEmpty()


def test_decodes_arbitrary_token_ids(spark):
    sequences = [[50256, 15496], [447, 99999, 11], [], [127]]
    rows = [
        (doc_id, np.array(ids, "<u4").tobytes()) for doc_id, ids in enumerate(sequences)
    ] + [(9, None)]
    expected = [
        (doc_id, LIBRARY.decode(ids, skip_special_tokens=False))
        for doc_id, ids in enumerate(sequences)
    ]
    assert_rows(
        bpe.decode(make_df(spark, rows, "doc_id bigint, ids binary", clashing="text")),
        [*expected, (9, "")],
    )


def test_rejects_context_dependent_tokenizer(spark, tmp_path):
    (tmp_path / "other.json").write_text(
        json.dumps(json.loads(TOKENIZER_DEFINITION) | {"normalizer": {"type": "NFC"}})
    )
    with pytest.raises(ValueError, match="byte-level"):
        bpe.encode(make_df(spark, [], DOCS_SCHEMA), str(tmp_path / "other.json"))


def test_sample_document_digests_match_reference(spark):
    def compute_digests(text):
        ids = encode_with_reference_tokenizer(text)
        return (
            len(ids) // 4,
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    docs = sample_rows("sf0.001", "documents", "doc_id", "text")
    expected = [(doc_id, *compute_digests(text or "")) for doc_id, text in docs]
    assert_rows(queries.token_digests(spark, get_sample_data_dir("sf0.001")), expected)
