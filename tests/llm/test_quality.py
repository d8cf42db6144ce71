import random
from collections import Counter

import numpy as np
import pytest

from crestcast.llm import tasks
from crestcast.llm.quality import (
    QualityModel,
    fit_quality_model,
    score_quality,
    filter_by_quality,
)
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import assert_same_rows

LABEL_SCHEMA = "doc_id long, quality int"
ZERO_WEIGHT_MODEL = QualityModel(np.zeros(16), threshold=0.0)


def compute_expected_counts(text):
    tokens = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    failed = len(tokens) < 10 or 100 * len(repeated_positions) > 20 * len(tokens)
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    n_chars = sum(map(len, tokens))
    return (
        len(tokens),
        n_chars,
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def corrupt_text(text, variant):
    """Corrupt the text to create a synthetic low-quality document."""
    return [text.replace(" ", "### "), text.upper(), text.replace(" ", " | ")][variant]


def test_base_counts_match_reference_and_docs_at_threshold_are_kept(spark):
    rng = random.Random(0)
    unique_words = " ".join(f"w{n}" for n in range(40))
    rows = [
        *make_edge_case_rows(),
        (30, f"a b c d e {unique_words} a b c d e"),
        (31, f"a b c d e {unique_words[3:]} a b c d e"),
        (32, "x #1\nx #1\n \n \nx #1\r\n<é>\nx #1"),
        *[(40 + n, "".join(rng.choices("ab  \n$", k=n))) for n in range(200)],
    ]
    expected = [
        (doc_id, *(counts := compute_expected_counts(text)), not counts[-1], 0.0)
        for doc_id, text in rows
    ]
    assert_same_rows(
        score_quality(make_documents_df(spark, rows), ZERO_WEIGHT_MODEL), expected
    )
    assert [row[-2] for row in expected if row[0] in (30, 31)] == [True, False]


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_quality_filter_generalizes_to_unlabelled_docs(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(tasks, "MAX_JOIN_SIDE_BYTES", broadcast_bytes)
    is_low_quality = {doc_id: doc_id % 7 == 0 for doc_id in range(700)}
    rows = [
        (
            k,
            (
                corrupt_text(generate_text(k, 80), k % 3)
                if is_low_quality[k]
                else generate_text(k, 80)
            ),
        )
        for k in is_low_quality
    ]
    labels = [(doc_id, int(not is_low_quality[doc_id])) for doc_id in range(280)]
    edge_case_labels = [(1, 1), (2, None), (None, 0), (7, 1), (10**6, 1)]
    docs_df = make_documents_df(spark, rows)
    model = fit_quality_model(
        docs_df, spark.createDataFrame(labels + edge_case_labels, LABEL_SCHEMA)
    )

    filtered_df = filter_by_quality(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert {row.doc_id for row in filtered_df.collect()} == {
        doc_id for doc_id in is_low_quality if not is_low_quality[doc_id]
    }
    same_pattern_df = make_documents_df(spark, [(1, "# " * 50), (2, "# " * 500)])
    short_doc, long_doc = score_quality(same_pattern_df, model).collect()
    assert short_doc.score == pytest.approx(long_doc.score, abs=0.05)


def test_only_base_rules_apply_without_labels(spark, odd_docs):
    model = fit_quality_model(odd_docs, spark.createDataFrame([], LABEL_SCHEMA))
    expected = [
        (doc_id, not compute_expected_counts(text)[-1], 0.0)
        for doc_id, text in make_edge_case_rows()
    ]
    assert_same_rows(
        score_quality(odd_docs, model).select("doc_id", "kept", "score"), expected
    )


def test_empty_input_returns_no_rows(spark, no_docs):
    model = fit_quality_model(no_docs, spark.createDataFrame([(1, 1)], LABEL_SCHEMA))
    assert score_quality(no_docs, model).collect() == []
