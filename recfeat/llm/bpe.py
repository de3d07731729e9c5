"""Byte-level BPE encoding and decoding, parallelised by splitting text at forced token boundaries.

No merge can span a byte pair that appears in no vocabulary token. Splitting at these pairs produces roughly
word-sized fragments, which are encoded independently and concatenated. Each task deduplicates its fragments before
applying the merges, and a long text can be distributed across tasks.

Token ids are stored as binary values of little-endian unsigned 32-bit integers, the layout that trainers memory-map.
"""

import json
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from recfeat.arrow import to_numpy
from recfeat.llm.slabs import split_batches_by_bytes
from recfeat.llm.tables import empty_if_null
from recfeat.workspace import get_shuffle_parallelism, repartition_small_scan

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
ID_TYPE = np.dtype("<u4")
# Longer texts are split into segments of about this many bytes and encoded across tasks.
SEGMENT_BYTES = 1 << 16
# Bytes of text that a task encodes at once. Larger chunks benefit more from fragment deduplication.
CHUNK_BYTES = 6 << 20
# Nearly all fragments are plain words of this form, which the pre-tokenizer regex would not split further.
PLAIN_WORD, PLAIN_WORD_BYTES = r"^ ?\p{L}+$", 32

# Bytes that a byte-level vocabulary maps to the same code point; the rest map to code points from U+0100 up.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
WHITE_SPACE = [
    character for character in map(chr, range(0x3001)) if character.isspace()
]


class Codec:
    """A byte-level BPE vocabulary and the byte pairs at which text can safely be split.

    Loaded from a tokenizer file, by default the one in ``TOKENIZER_DIR``, and serialised with each task's closure.
    """

    def __init__(self, path: str | None = None) -> None:
        config = json.loads(
            Path(
                path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
            ).read_bytes()
        )
        _require_plain_byte_level(config)
        self._definition = json.dumps(config | {"truncation": None, "padding": None})
        self._tokenizer = None

        vocab = config["model"]["vocab"]
        byte_decoder = dict(
            enumerate(
                (byte for byte in range(256) if byte not in PRINTABLE_BYTES),
                start=0x100,
            )
        )
        token_to_id = {
            token.translate(byte_decoder).encode("latin-1"): token_id
            for token, token_id in vocab.items()
        }
        self._byte_ids = np.array([token_to_id[bytes([byte])] for byte in range(256)])
        self._added = {
            token["id"]: token["content"] for token in config["added_tokens"]
        }
        id_to_token = {
            token_id: token for token, token_id in token_to_id.items()
        } | self._added
        self.tokens = pa.array(
            [id_to_token.get(i, b"") for i in range(max(id_to_token) + 2)],
            pa.large_binary(),
        )
        self.forced = _find_boundary_pairs(self.tokens)

        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        ]
        self._ranked_pairs = pd.Index(
            [vocab[left] << 32 | vocab[right] for left, right in merges]
        )
        self._merged_ids = np.array([vocab[left + right] for left, right in merges])

    def cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a boolean mask of fragment boundaries over all byte offsets, including the end offset."""
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self.forced.ravel()[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        return is_boundary

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed token ids. The input must not contain nulls."""
        data, offsets = _to_buffers(texts)
        is_boundary = self.cuts(data)
        is_boundary[offsets] = True
        fragment_offsets = np.flatnonzero(is_boundary)
        fragments = _from_buffers(
            data, fragment_offsets, pa.large_string()
        ).dictionary_encode()
        ids = self._encode_fragments(fragments.dictionary).take(fragments.indices)
        return _concat_groups(ids, np.searchsorted(fragment_offsets, offsets))

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each sequence of packed token ids to text. The input must not contain nulls."""
        data, offsets = _to_buffers(ids)
        tokens = self.tokens.take(np.minimum(data.view(ID_TYPE), len(self.tokens) - 1))
        texts = _concat_groups(tokens, offsets // ID_TYPE.itemsize)
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )

    def _encode_fragments(self, fragments: pa.Array) -> pa.Array:
        """Encode plain words directly; use the tokenizer for fragments that may need its regex or special tokens."""
        is_plain = to_numpy(pc.match_substring_regex(fragments, PLAIN_WORD))
        is_plain &= to_numpy(pc.binary_length(fragments)) <= PLAIN_WORD_BYTES
        for added_token in self._added.values():
            is_plain &= ~to_numpy(pc.match_substring(fragments, added_token))

        # Disable tokenizer threads by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = self._tokenizer or Tokenizer.from_str(self._definition)
        fallback_ids = [
            np.array(
                self._tokenizer.encode_batch_fast([fragment], add_special_tokens=False)[
                    0
                ].ids,
                ID_TYPE,
            ).tobytes()
            for fragment in fragments.filter(~is_plain).to_pylist()
        ]
        ids = pa.concat_arrays(
            [
                pa.array(fallback_ids, pa.large_binary()),
                self._merge(fragments.filter(is_plain)),
            ]
        )
        return ids.take(
            np.where(
                is_plain, len(fallback_ids) + is_plain.cumsum(), (~is_plain).cumsum()
            )
            - 1
        )

    def _merge(self, words: pa.Array) -> pa.Array:
        """Apply the BPE merges, vectorised over words of equal token count, longest first.

        Each word applies its lowest-ranked merge and moves to the next shorter group, until no merge applies.
        """
        data, offsets = _to_buffers(words)
        lengths = np.diff(offsets)
        output_ids = np.full((len(words), PLAIN_WORD_BYTES), -1, np.int32)
        rows, ids = np.empty(0, int), np.empty((0, PLAIN_WORD_BYTES), int)
        for length in range(PLAIN_WORD_BYTES, 0, -1):
            new_rows = np.flatnonzero(lengths == length)
            rows = np.concatenate([rows, new_rows])
            ids = np.concatenate(
                [ids, self._byte_ids[data[offsets[new_rows, None] + np.arange(length)]]]
            )
            # Pairs without a merge rule get rank -1, which sorts last when viewed as unsigned.
            ranks = np.full(ids.shape, -1)
            pairs = ids[:, :-1] << 32 | ids[:, 1:]
            ranks[:, :-1] = self._ranked_pairs.get_indexer(pairs.ravel()).reshape(
                pairs.shape
            )
            positions = ranks.view(np.uint64).argmin(1)
            best_ranks = ranks[np.arange(len(rows)), positions]
            output_ids[rows[best_ranks < 0], :length] = ids[best_ranks < 0]
            rows, ids, positions, best_ranks = (
                values[best_ranks >= 0] for values in (rows, ids, positions, best_ranks)
            )
            ids = np.where(
                np.arange(length - 1) < positions[:, None], ids[:, :-1], ids[:, 1:]
            )
            ids[np.arange(len(rows)), positions] = self._merged_ids[best_ranks]
        output_offsets = (
            np.r_[0, np.count_nonzero(output_ids >= 0, axis=1).cumsum()]
            * ID_TYPE.itemsize
        )
        return _from_buffers(
            output_ids[output_ids >= 0].astype(ID_TYPE),
            output_offsets,
            pa.large_binary(),
        )


def encode(
    docs: DataFrame,
    tokenizer: str | None = None,
    round_trip: bool = False,
    segment_bytes: int = SEGMENT_BYTES,
) -> DataFrame:
    """Encode ``text`` without adding special tokens, returning ``doc_id`` and ``ids`` for each input row.

    ``tokenizer`` is the path to a tokenizer file, by default the one in ``TOKENIZER_DIR``. Its truncation and
    padding settings are ignored. With ``round_trip``, the ids are also decoded into a ``decoded`` column.

    Null and empty texts produce no tokens, and long texts are never truncated. Null document ids and duplicate rows
    are preserved, other columns are ignored, and empty input returns an empty result.
    """
    spark = docs.sparkSession
    codec = Codec(tokenizer)
    output_cols = (
        {"ids": "binary", "decoded": "string"} if round_trip else {"ids": "binary"}
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text", CHUNK_BYTES):
            ids = codec.encode(batch["text"])
            result = batch.drop_columns("text").append_column("ids", ids)
            yield (
                result.append_column("decoded", codec.decode(ids))
                if round_trip
                else result
            )

    def encode_texts(df: DataFrame) -> DataFrame:
        placeholder_cols = {
            name: F.lit(None).cast(dtype) for name, dtype in output_cols.items()
        }
        return df.mapInArrow(
            encode_batches, df.drop("text").withColumns(placeholder_cols).schema
        )

    texts = docs.select("doc_id", empty_if_null("text").alias("text"))
    is_long = F.octet_length("text") > segment_bytes
    segments = (
        _split_into_segments(texts.where(is_long), codec, segment_bytes)
        .repartition(get_shuffle_parallelism(spark), "doc_id", "digest", "segment")
        .groupBy("doc_id", "digest", "segment", "text")
        .agg(F.count("*").alias("copies"))
    )
    reassembled = (
        encode_texts(segments)
        .groupBy("doc_id", "digest", "copies")
        .agg(
            *[
                F.expr(f"listagg({name}) WITHIN GROUP (ORDER BY segment)").alias(name)
                for name in output_cols
            ]
        )
        .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    )
    return encode_texts(repartition_small_scan(texts.where(~is_long))).union(
        reassembled.select("doc_id", *output_cols)
    )


def decode(encoded_df: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Replace ``ids`` with the decoded ``text``, including special tokens, and keep all other columns.

    Null ids decode to an empty string, out-of-vocabulary ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    codec = Codec(tokenizer)
    df = encoded_df.drop("text").withColumn("ids", F.coalesce("ids", F.lit(b"")))

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "ids"):
            yield batch.drop_columns("ids").append_column(
                "text", codec.decode(batch["ids"])
            )

    return df.mapInArrow(
        decode_batches,
        df.drop("ids").withColumn("text", F.lit(None).cast("string")).schema,
    )


def _split_into_segments(
    texts: DataFrame, codec: Codec, segment_bytes: int
) -> DataFrame:
    """Split each text at the first forced boundary at or after each multiple of ``segment_bytes``."""

    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text", CHUNK_BYTES):
            for row in range(len(batch)):
                data, _ = _to_buffers(batch["text"][row : row + 1])
                splits = np.flatnonzero(codec.cuts(data))
                offsets = np.unique(
                    splits[
                        np.searchsorted(
                            splits, [*range(0, len(data), segment_bytes), len(data)]
                        )
                    ]
                )
                keys = batch.drop_columns("text").take(np.full(len(offsets) - 1, row))
                segments = keys.append_column(
                    "text",
                    _from_buffers(data, offsets, pa.large_string()).cast(pa.string()),
                )
                yield segments.append_column(
                    "segment", pa.array(range(len(segments)), pa.int32())
                )

    keyed_texts = texts.select("doc_id", F.xxhash64("text").alias("digest"), "text")
    return keyed_texts.mapInArrow(
        segment_batches, keyed_texts.withColumn("segment", F.lit(0)).schema
    )


def _require_plain_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        *(
            model.get(key)
            for key in (
                "dropout",
                "ignore_merges",
                "continuing_subword_prefix",
                "end_of_word_suffix",
            )
        ),
        *(
            token[key]
            for token in config["added_tokens"]
            for key in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        "merges" not in model
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(
            "only plain byte-level BPE tokenizers can be cut at forced boundaries"
        )


def _find_boundary_pairs(tokens: pa.Array) -> np.ndarray:
    """Return a mask of byte pairs that appear in no token and can be split without changing pre-tokenisation."""
    data, offsets = _to_buffers(tokens)
    inner_offsets = np.setdiff1d(np.arange(len(data)), offsets)
    is_boundary = np.ones((256, 256), bool)
    is_boundary[data[inner_offsets - 1], data[inner_offsets]] = False
    # Never split inside a UTF-8 character, or before an apostrophe: contraction matching depends on the preceding text.
    is_boundary[:, 0x80:0xC0] = is_boundary[:, ord("'")] = False
    # The pre-tokenizer splits the last character off a whitespace run if a word follows, so keep both in one fragment.
    last_bytes = [character.encode()[-1] for character in WHITE_SPACE]
    is_boundary[
        np.ix_(last_bytes, [byte for byte in range(256) if not bytes([byte]).isspace()])
    ] = False
    return is_boundary


def _to_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the values as one contiguous byte array and their zero-based offsets, including the end offset."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _from_buffers(
    data: np.ndarray, offsets: np.ndarray, dtype: pa.DataType
) -> pa.Array:
    return pa.Array.from_buffers(
        dtype, len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def _concat_groups(values: pa.Array, group_offsets: np.ndarray) -> pa.Array:
    """Concatenate the values between consecutive indices in ``group_offsets``."""
    data, offsets = _to_buffers(values)
    return _from_buffers(data, offsets[group_offsets], pa.large_binary()).cast(
        pa.binary()
    )
