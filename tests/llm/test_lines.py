"""Test line deduplication against a brute-force comparison of each line with all earlier lines."""

import random
from fractions import Fraction

import pytest

from recfeat.llm import queries, queries_sql
from recfeat.llm.lines import _summarise, _verified, dedup_lines
from recfeat.workspace import Scratch
from tests.llm.support import (
    DOCS_SCHEMA,
    assert_matches_corpus_sql,
    apply_random_edits,
    make_df,
    words,
)
from tests.support import assert_rows, get_sample_data_dir


def brute_force(rows, threshold):
    def is_similar(left, right):
        overlap = len(left & right)
        return overlap >= threshold * (len(left) + len(right) - overlap)

    seen_token_sets, results = [], {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is not None, row[0])):
        lines, removed = [] if text is None else text.split("\n"), []
        for line_number, tokens in enumerate(
            set(line.lower().split()) for line in lines
        ):
            if tokens and any(is_similar(tokens, other) for other in seen_token_sets):
                removed.append(line_number)
            seen_token_sets.append(tokens)
        deduped_text = "\n".join(
            line for line_number, line in enumerate(lines) if line_number not in removed
        )
        results[doc_id] = (doc_id, text and deduped_text, len(lines), removed)
    return [results[doc_id] for doc_id, _ in rows]


def make_edge_case_documents():
    rng = random.Random(0)
    lines = [
        " ".join(
            apply_random_edits(rng, original, rng.randrange(1 + len(original) // 2))
        )
        for original in (
            words(rng, length)
            for length in (1, 3, 5, 10, 10, 30, 80, 90, 220, 240, 900)
        )
        for _ in range(25)
    ]
    lines += [f"this line is on every page {rng.choice('ab')}" for _ in range(150)]
    rng.shuffle(lines)
    rows = [(10 + i, "\n".join(lines[i::60])) for i in range(60)]
    long_line = " ".join(f"u{i}" for i in range(30_000))
    return rows + [
        *[
            (None, "first of all"),
            (-5, "All OF\tfirst\r\n\n \n"),
            (1, None),
            (2, ""),
            rows[0],
        ],
        *[
            (3, "a b c d\na b c d e\nb c d e\nb c d f\nx\nx"),
            (4, long_line),
            (5, f"{long_line} more\nstays"),
        ],
    ]


@pytest.mark.parametrize("threshold", ["4/5", "1/2"])
def test_edge_case_documents_match_brute_force(spark, request, threshold):
    if threshold == "4/5":
        request.getfixturevalue("as_if_large")
    rows = make_edge_case_documents()
    result_df = dedup_lines(
        make_df(spark, rows, DOCS_SCHEMA, clashing="document numbers n_lines"),
        float(Fraction(threshold)),
    )
    assert result_df.columns == [
        "doc_id",
        "text",
        "document",
        "numbers",
        "n_lines",
        "removed_lines",
    ]
    assert_rows(
        result_df.drop("document", "numbers"), brute_force(rows, Fraction(threshold))
    )


def test_removes_near_duplicates_sharing_a_hot_token(spark, as_if_large):
    rows = [
        (doc_id, f"the same eight words stand on every page p{doc_id}")
        for doc_id in range(600)
    ]
    result_df = dedup_lines(make_df(spark, rows, DOCS_SCHEMA))
    assert_rows(result_df.filter("text != ''").select("doc_id", "text"), rows[:1])


def test_document_text_is_pruned_from_exploded_lines(spark, monkeypatch):
    exploded_columns = set()

    def summarise_spy(lines_df, *args):
        node = lines_df._jdf.queryExecution().optimizedPlan()
        while node.nodeName() != "Generate":
            node = node.children().head()
        exploded_columns.update(node.schema().fieldNames())
        return _summarise(lines_df, *args)

    monkeypatch.setattr("recfeat.llm.lines._summarise", summarise_spy)
    result_df = dedup_lines(
        make_df(spark, [(1, "a b c d\n  d  c b a e \nf")], DOCS_SCHEMA)
    )
    assert_rows(result_df, [(1, "a b c d\nf", 3, [1])])
    assert "line" in exploded_columns and "text" not in exploded_columns


def test_pairing_is_limited_to_prefix_positions_with_candidates(spark, monkeypatch):
    row_counts = []

    def verified_spy(later_lines_df, *args):
        row_counts.append(later_lines_df.count())
        return _verified(later_lines_df, *args)

    monkeypatch.setattr("recfeat.llm.lines._verified", verified_spy)
    shared_text = " ".join(f"w{i}" for i in range(99))
    result_df = dedup_lines(
        make_df(
            spark, [(1, f"{shared_text} one"), (2, f"{shared_text} two")], DOCS_SCHEMA
        )
    )
    assert_rows(result_df, [(1, f"{shared_text} one", 1, []), (2, "", 1, [0])])
    # Each prefix has 21 tokens, but two similar 100-token sets must share a token within the first 12 of each.
    assert row_counts == [24, 12]


def test_line_pair_join_reuses_shuffle_exchange(spark, configure, monkeypatch):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", "false")
    plans, original_table = {}, Scratch.table

    def table_spy(scratch, df, name):
        plans.setdefault(name, df._jdf.queryExecution().executedPlan().toString())
        return original_table(scratch, df, name)

    monkeypatch.setattr(Scratch, "table", table_spy)
    assert_rows(
        dedup_lines(make_df(spark, [(1, "a b c d\na b c d e")], DOCS_SCHEMA)),
        [(1, "a b c d", 2, [1])],
    )
    assert (
        plans["line-pairs"].count("FileScan ")
        == plans["line-pairs"].count("ReusedExchange ")
        == 1
    )


def test_non_ascii_letters_and_whitespace_only_lines(spark):
    rows = [
        (1, "Élan ΟΔΟΣ\nΣΑΣ Plain\n\t\r"),
        (2, "οδος\x0bélan\r\n\x0c\nPLAIN\tσας\n\t\r\nelan οδος"),
    ]
    assert_rows(
        dedup_lines(make_df(spark, rows, DOCS_SCHEMA)),
        brute_force(rows, Fraction(4, 5)),
    )


def test_empty_input(spark):
    assert dedup_lines(make_df(spark, [], DOCS_SCHEMA)).isEmpty()


def test_sample_documents(spark):
    data_dir = get_sample_data_dir("sf0.001")
    assert_matches_corpus_sql(
        queries.deduplicated_lines(spark, data_dir),
        data_dir,
        queries_sql.DEDUPLICATED_LINES,
    )
