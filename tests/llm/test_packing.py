"""Test that packing has no data loss or overlaps and uses about as few sequences as best-fit decreasing."""

import bisect
import random
import zlib
from collections import defaultdict

import numpy as np

from recfeat.llm import queries
from recfeat.llm.packing import assemble_sequences, split_into_pieces, pack
from tests.llm.support import make_df, sample_rows
from tests.llm.test_bpe import encode_with_reference_tokenizer
from tests.support import assert_rows, get_sample_data_dir, collect_tuples


def best_fit_decreasing(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        bin_index = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(bin_index) if bin_index < len(free_space) else capacity)
            - length,
        )
    return len(free_space)


def assert_packed_tightly(placements, capacity):
    end_offsets = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == end_offsets[sequence_id]
        end_offsets[sequence_id] += length
    assert max(end_offsets.values()) <= capacity
    assert (
        len(end_offsets)
        <= 1.01 * best_fit_decreasing([length for _, _, length in placements], capacity)
        + 1
    )


def test_splits_only_long_documents_with_remainder_in_first_piece(spark):
    def to_bytes(*token_ids):
        return np.array(token_ids, "<u4").tobytes()

    rows = [
        (1, None),
        (2, b""),
        (None, to_bytes(7, 8, 9)),
        (3, to_bytes(1, 2, 3, 4)),
        (3, to_bytes(1, 2, 3, 4)),
    ]
    pieces_df = split_into_pieces(
        make_df(spark, rows, "doc_id bigint, ids binary", clashing="piece length"),
        capacity=4,
    )
    unsplit_rows = [
        (1, 0, 0, 1, to_bytes(0)),
        (2, 0, 0, 1, to_bytes(0)),
        (None, 0, 0, 4, to_bytes(7, 8, 9, 0)),
    ]
    assert_rows(
        pieces_df,
        unsplit_rows
        + 2 * [(3, 0, 0, 1, to_bytes(1)), (3, 1, 1, 4, to_bytes(2, 3, 4, 0))],
    )

    sequences = collect_tuples(assemble_sequences(pack(pieces_df, capacity=4)))
    assert sorted(offsets for _, _, offsets in sequences) == [
        [0],
        [0],
        [0],
        [0, 1, 2, 3],
    ]
    assert sorted(
        np.frombuffer(sequence, "<u4").sum() for _, sequence, _ in sequences
    ) == [2, 9, 9, 24]


def test_packs_pieces_with_skewed_lengths(spark, as_if_large):
    rng = random.Random(0)
    lengths = [1] * 1000 + [rng.randint(1, 64) for _ in range(2000)] + [None, 0, 65]
    rows = [(i // 2 or None, length) for i, length in enumerate(lengths)]
    pieces_df = make_df(
        spark, rows, "doc_id bigint, length bigint", clashing="id size row offset"
    )
    packed_df = pack(pieces_df, capacity=64)
    assert packed_df.columns == [
        "doc_id",
        "length",
        "id",
        "size",
        "row",
        "sequence_id",
        "offset",
    ]
    packed_rows = collect_tuples(
        packed_df.select("doc_id", "sequence_id", "offset", "length")
    )
    assert_rows([(doc_id, length) for doc_id, _, _, length in packed_rows], rows)
    assert {
        length for _, sequence_id, _, length in packed_rows if sequence_id is None
    } == {None, 0, 65}
    assert_packed_tightly([row[1:] for row in packed_rows if row[1] is not None], 64)


def test_empty_input(spark):
    assert pack(make_df(spark, [], "length bigint")).isEmpty()


def test_sample_documents(spark):
    expected = []
    for doc_id, text in sample_rows("sf0.001", "documents", "doc_id", "text"):
        ids = np.frombuffer(encode_with_reference_tokenizer(text) + bytes(4), "<u4")
        for piece, end in enumerate(reversed(range(len(ids), 0, -2048))):
            start = max(end - 2048, 0)
            expected.append(
                (doc_id, piece, start, end - start, zlib.crc32(ids[start:end]))
            )
    packed_rows = collect_tuples(
        queries.packed_documents(spark, get_sample_data_dir("sf0.001"))
    )
    assert_rows([row[:5] for row in packed_rows], expected)
    assert_packed_tightly(
        [
            (sequence_id, offset, length)
            for _, _, _, length, _, sequence_id, offset in packed_rows
        ],
        2048,
    )
