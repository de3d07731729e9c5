"""Test that the pipeline removes toxic and duplicate content and preserves clean documents, using synthetic text."""

import random

import corpus_pipeline
from recfeat.llm.tables import SCHEMAS
from recfeat.workspace import materialize
from tests.llm.support import make_df, words
from tests.llm.test_bpe import encode_with_reference_tokenizer
from tests.support import assert_rows, get_sample_data_dir, collect_tuples


def iter_stage_outputs(spark, docs_df):
    for _, stage in corpus_pipeline.STAGES:
        docs_df = materialize(
            stage(spark, docs_df, get_sample_data_dir("sf0.01")), "stage"
        )
        yield docs_df


def test_each_stage_produces_expected_output(spark):
    rng = random.Random(0)
    original = words(rng, 200)
    other_text = " ".join(words(rng, 40))
    texts = {
        1: " ".join(original) + "\nSubscribe to our letter",
        2: "You stupid worthless idiot, you pathetic clown.",
        3: f"{other_text}\nsubscribe to our letter",
        4: " ".join(original),
        5: "\n".join(
            " ".join(original[start : start + 50]) for start in range(0, 200, 50)
        ),
        6: None,
        7: "",
        8: " ".join(f"u{i}" for i in range(20_000)),
        None: "A row without an id",
    }
    rows = [
        (doc_id, text, None, "src", text and len(text) or None)
        for doc_id, text in texts.items()
    ]
    docs_df = make_df(
        spark,
        [*rows, rows[0]],
        SCHEMAS["documents"],
        clashing="score row kept removed_lines ids",
    )
    non_toxic_df, line_deduped_df, doc_deduped_df, packed_df = iter_stage_outputs(
        spark, docs_df
    )
    assert (
        non_toxic_df.dtypes
        == line_deduped_df.dtypes
        == doc_deduped_df.dtypes
        == docs_df.dtypes
    )
    assert_rows(non_toxic_df, collect_tuples(docs_df.filter("NOT doc_id <=> 2")))
    assert_rows(
        line_deduped_df.select("doc_id"),
        [(doc_id,) for doc_id in (1, 1, 3, 5, 6, 7, 8, None)],
    )

    expected = [row for row in rows if row[0] in (1, 6, 7, 8, None)] + [
        (3, other_text, None, "src", len(other_text))
    ]
    assert_rows(doc_deduped_df, [(*row, *"?????") for row in expected])
    pieces = collect_tuples(packed_df.orderBy("piece").select("doc_id", "ids"))
    for doc_id, text, *_ in expected:
        assert b"".join(
            ids for piece_doc_id, ids in pieces if piece_doc_id == doc_id
        ) == encode_with_reference_tokenizer(text) + bytes(4)


def test_empty_corpus(spark, tmp_path):
    for name in "documents", "labels":
        make_df(spark, [], SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
