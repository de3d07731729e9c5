"""Test licence detection on a synthetic source tree. All files and copyright lines are fictitious."""

import math
import random
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from recfeat.llm import licenses
from recfeat.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from recfeat.llm.licenses import scan_licenses
from tests.llm.support import apply_random_edits, make_df
from tests.support import assert_rows, collect_tuples

FILES_SCHEMA = "doc_id bigint, path string, text string"


def get_longest_template(name):
    return max(
        (text for license_name, text in TEMPLATES if license_name == name), key=len
    )


def test_resolves_license_from_inline_notice_or_nearest_license_file(
    spark, as_if_large
):
    lgpl_script = (
        "#!/bin/sh\n# Copyright 2020 Nobody."
        + get_longest_template("LGPL-2.1").replace("\n", "\n# ")
        + "\nexit"
    )
    bsd_text = "Copyright Nobody. All rights reserved.\n" + get_longest_template(
        "BSD-3-Clause"
    )
    gpl_text = "GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007\n\n" + " ".join(
        f"clause{n} x" for n in range(500)
    )
    trailing_notice_text = "Plain prose. " * 50_000 + "\nLicenced under CC BY-NC 4.0."
    cases = [
        (
            "a/LICENSE",
            "MIT License\n\nCopyright (c) Nobody\n" + get_longest_template("MIT"),
            "MIT",
            "a/LICENSE",
        ),
        ("a/src/deep/main.py", "print(1)", "MIT", "a/LICENSE"),
        ("./a//notes.txt", "She lost her driving licence.", "MIT", "a/LICENSE"),
        ("a/null", None, "MIT", "a/LICENSE"),
        ("a/run.sh", lgpl_script, "LGPL-2.1", "a/run.sh"),
        (
            "a/tag.c",
            "// SPDX-License-Identifier: Apache-2.0\nint x;",
            "Apache-2.0",
            "a/tag.c",
        ),
        ("a/essay.txt", trailing_notice_text, "CC-BY-NC-4.0", "a/essay.txt"),
        ("a/vendor/COPYING.txt", bsd_text, "BSD-3-Clause", "a/vendor/COPYING.txt"),
        ("a\\vendor\\lib\\empty.c", "", "BSD-3-Clause", "a/vendor/COPYING.txt"),
        ("a/odd/LICENSE", "Ask first.", "MIT", "a/LICENSE"),
        ("ab/main.py", "print(1)", None, None),
        ("b/LICENSE-2", gpl_text, "GPL-3.0", "b/LICENSE-2"),
        ("b/LICENSE-1", gpl_text, "GPL-3.0", "b/LICENSE-1"),
        (
            "b/secret.txt",
            "(c) Nobody. All rights reserved.",
            ALL_RIGHTS_RESERVED,
            "b/secret.txt",
        ),
        *[(f"b/file{i}", "", "GPL-3.0", "b/LICENSE-1") for i in range(200)],
        (None, "Released under the MIT License.", "MIT", None),
        (None, None, None, None),
        *[
            (f"t/{i}/LICENSE", text, name, f"t/{i}/LICENSE")
            for i, (name, text) in enumerate(TEMPLATES)
        ],
    ]
    rows = [(i or None, *case) for i, case in enumerate(cases)]
    rows += rows[:2]
    files_df = make_df(
        spark,
        [row[:3] for row in rows],
        FILES_SCHEMA,
        clashing="license file directory passage",
    )
    expected = [
        (
            doc_id,
            path,
            name,
            name and ("own" if source == path else "inherited"),
            source,
        )
        for doc_id, path, _, name, source in rows
    ]
    assert_rows(scan_licenses(files_df).drop("similarity"), expected)


def test_similarity_matches_tf_idf_cosine(spark):
    templates = [
        ("A", "license to share and share alike"),
        ("B", "license to sell"),
        ("C", "no license"),
    ]
    text = "a license to share alike"

    def count_terms(doc):
        return Counter([*doc.split(), *pairwise(doc.split())])

    def compute_normalized_tf_idf(doc):
        doc_freq = {
            term: sum(term in count_terms(template) for _, template in templates) or 1
            for term in count_terms(doc)
        }
        weights = {
            term: (1 + math.log(n)) * (1 + math.log(3 / doc_freq[term]))
            for term, n in count_terms(doc).items()
        }
        return Counter(
            {
                term: weight / math.hypot(*weights.values())
                for term, weight in weights.items()
            }
        )

    result = scan_licenses(
        make_df(spark, [(1, "x", text)], FILES_SCHEMA), templates
    ).first()
    cosine = sum(
        weight * compute_normalized_tf_idf(templates[0][1])[term]
        for term, weight in compute_normalized_tf_idf(text).items()
    )
    assert result.license == "A" and result.similarity == pytest.approx(
        cosine, abs=1e-6
    )


def test_detects_notices_without_license_keyword(spark):
    cases = [
        ("LICENSE", "Licensed under the MIT License", "MIT", "own"),
        ("a/LICENSE", "CC BY-NC 4.0", "CC-BY-NC-4.0", "own"),
        ("a/photo.txt", "A lake.", "CC-BY-NC-4.0", "inherited"),
        (
            "a/essay.txt",
            "It rained all day. Released under CC BY 4.0",
            "CC-BY-4.0",
            "own",
        ),
        ("a/run.sh", "# CC BY-SA\n# 4.0\nexit", "CC-BY-SA-4.0", "own"),
    ]
    result_df = scan_licenses(
        make_df(spark, [(1, path, text) for path, text, *_ in cases], FILES_SCHEMA)
    )
    assert_rows(
        result_df.select("path", "license", "origin"),
        [(path, *rest) for path, _, *rest in cases],
    )


def test_passage_pruning_preserves_results(spark, monkeypatch):
    rng = random.Random(0)
    token_lists = [
        text.split() * repeats for _, text in TEMPLATES for repeats in (1, 3)
    ]
    texts = [
        apply_random_edits(rng, tokens, len(tokens) * noise_level // 4)
        for tokens in token_lists
        for noise_level in range(5)
    ]
    files_df = make_df(
        spark,
        [
            (doc_id, f"{doc_id}/LICENSE", " ".join(text))
            for doc_id, text in enumerate(texts)
        ],
        FILES_SCHEMA,
    )
    result_df = scan_licenses(files_df)
    monkeypatch.setattr(licenses, "_highest_cosine", lambda vocabulary: F.lit(1.0))
    assert_rows(result_df, collect_tuples(scan_licenses(files_df)))


def test_empty_input(spark):
    assert scan_licenses(make_df(spark, [], FILES_SCHEMA)).isEmpty()


def test_passage_terms_are_not_shuffled(spark, monkeypatch):
    plans = []
    original_best_templates = licenses._best_templates

    def best_templates_spy(*args):
        matches_df = original_best_templates(*args)
        plans.append(matches_df._jdf.queryExecution().executedPlan().toString())
        return matches_df

    monkeypatch.setattr(licenses, "_best_templates", best_templates_spy)
    assert (
        scan_licenses(
            spark.createDataFrame([(1, "LICENSE", "MIT License")], FILES_SCHEMA)
        )
        .first()
        .license
        == "MIT"
    )
    shuffles = [
        line
        for line in plans[0].splitlines()
        if "Exchange hashpartitioning(passage" in line
    ]
    assert shuffles and not any(
        "term#" in line or "template#" in line for line in shuffles
    )
