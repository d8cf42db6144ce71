import hashlib
import re
from collections import defaultdict

import pytest

from crestcast.llm import tasks
from crestcast.llm.exact_dedup import (
    ChunkingConfig,
    drop_exact_duplicates,
    group_exact_duplicates,
)
from crestcast.llm.ragged import Ragged
from tests.llm.corpus import make_documents_df, make_edge_case_rows, generate_text, rank
from tests.support import assert_same_rows


def compute_expected_groups(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return [
        (
            doc_id,
            keep_id,
            len(doc_ids),
            doc_id == keep_id,
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, doc_ids in groups.items()
        for keep_id in [min(doc_ids, key=rank)]
        for doc_id in doc_ids
    ]


def test_edge_cases_match_reference_implementation(odd_docs):
    assert_same_rows(
        group_exact_duplicates(odd_docs), compute_expected_groups(make_edge_case_rows())
    )


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_distinguishes_chunks_with_hash_collisions(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(tasks, "MAX_JOIN_SIDE_BYTES", broadcast_bytes)
    texts = [f"text {n % 400}" for n in range(600)] + [
        " a",
        "a",
        "a ",
        "a\t",
        generate_text(0, 300),
    ]
    rows = list(enumerate(texts))
    weak_hash_config = ChunkingConfig(16, 16, 64, digest_bytes=1)
    assert_same_rows(
        group_exact_duplicates(make_documents_df(spark, rows), weak_hash_config),
        compute_expected_groups(rows),
    )


def test_insertion_changes_only_adjacent_chunks():
    text = generate_text(0, 20_000).encode()
    before, after = (
        ChunkingConfig().cut(Ragged.from_rows([version], "u1")).to_bytes()
        for version in (text, b"inserted " + text)
    )
    assert b"".join(before) == text and len(before) > 30
    assert len(set(after) - set(before)) <= 2


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_keeps_one_row_per_text_and_preserves_columns(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(tasks, "MAX_JOIN_SIDE_BYTES", broadcast_bytes)
    rows = [
        (1, "a b"),
        (1, "a b"),
        (1, "a  b"),
        (2, "a b"),
        (None, "c"),
        (None, "c"),
        (3, None),
    ]
    docs = make_documents_df(spark, [*rows, (4, "")])
    deduped = drop_exact_duplicates(docs)
    assert deduped.columns == docs.columns
    assert_same_rows(
        deduped.select("doc_id", "kept"), [(1, "extra"), (None, "extra"), (3, "extra")]
    )


def test_empty_input_returns_no_rows(no_docs):
    assert group_exact_duplicates(no_docs).collect() == []
