import random
from itertools import groupby

from crestcast.llm import tasks
from crestcast.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    rank,
    split_words,
)
from tests.support import assert_same_rows


def compute_expected_dedup(rows, width):
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: rank(row[0])):
        tokens = split_words(text)
        removed_mask = [False] * len(tokens)
        for start in range(len(tokens) - width + 1):
            if (window := " ".join(tokens[start : start + width])) in seen:
                removed_mask[start : start + width] = [True] * width
            seen.add(window)
        runs = groupby(range(len(removed_mask)), removed_mask.__getitem__)
        removed_runs = [list(run) for is_removed, run in runs if is_removed]
        intervals = [{"start": run[0], "end": run[-1] + 1} for run in removed_runs]
        kept_text = " ".join(
            word for word, is_removed in zip(tokens, removed_mask) if not is_removed
        )
        results[doc_id, text] = (
            doc_id,
            len(tokens),
            sum(removed_mask),
            intervals,
            kept_text,
        )
    return [results[row] for row in rows]


def test_edge_cases_match_reference(odd_docs):
    assert_same_rows(
        remove_repeated_passages(odd_docs),
        compute_expected_dedup(make_edge_case_rows(), 20),
    )


def test_handles_skew_and_dense_repeats_across_blocks_without_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(tasks, "MAX_JOIN_SIDE_BYTES", 0)
    rng = random.Random(1)
    passage = generate_text(0, 12)
    doc_ids = rng.sample(range(-(10**18), 10**18), 300)
    rows = [
        (
            doc_id,
            " ".join(
                [
                    *rng.choices("abcdef", k=rng.randrange(30)),
                    passage * (doc_id % 3 == 0),
                ]
            ),
        )
        for doc_id in doc_ids
    ]
    deduped_df = remove_repeated_passages(
        make_documents_df(spark, rows), window_words=5, block_bytes=700
    )
    assert_same_rows(deduped_df, compute_expected_dedup(rows, 5))


def test_removes_duplicate_window_overlapping_its_first_occurrence(spark):
    (row,) = remove_repeated_passages(
        make_documents_df(spark, [(1, "a a a a b")]), 3
    ).collect()
    assert (row.kept_text, [tuple(interval) for interval in row.removed]) == (
        "a b",
        [(1, 4)],
    )


def test_empty_input_returns_no_rows(no_docs):
    assert remove_repeated_passages(no_docs).collect() == []
