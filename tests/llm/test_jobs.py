"""Test the jobs on sample tables against reference SQL or tokenizer libraries."""

import hashlib
import zlib
from itertools import accumulate

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from crestcast.llm import jobs, statements
from crestcast.sources.tables import get_table_path
from tests.llm.test_secret_scan import compute_expected_spans
from tests.support import assert_same_rows, to_tuples


def read_texts(data_dir):
    table = pq.read_table(
        get_table_path(data_dir, "documents"), columns=["doc_id", "text"]
    )
    return dict(sorted(to_tuples(table)))


@pytest.fixture(scope="module")
def texts(small_dir):
    return read_texts(small_dir)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def crc32(ids):
    return zlib.crc32(np.array(ids, "<u4"))


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        pytest.param(
            jobs.exact_dedup, statements.EXACT_DUPLICATE_GROUPS_SQL, id="exact_dedup"
        ),
        pytest.param(
            jobs.jaccard_join, statements.NEAR_DUPLICATE_GROUPS_SQL, id="jaccard_join"
        ),
        pytest.param(
            jobs.substring_dedup, statements.SUBSTRING_DEDUP_SQL, id="substring_dedup"
        ),
    ],
)
def test_deduplication_matches_reference_sql(spark, medium_dir, job, sql):
    with duckdb.connect() as connection:
        connection.read_parquet(get_table_path(medium_dir, "documents")).create_view(
            "documents"
        )
        expected = pa.table(connection.sql(sql))
    actual = job(spark, medium_dir).toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


def test_secret_scan_counts_and_hashes_match_regex_spans(spark, medium_dir):
    rows = jobs.secret_scan(spark, medium_dir).collect()
    texts = read_texts(medium_dir)
    assert len(rows) == len(texts) and any(row.n_assign for row in rows)
    for row in rows:
        spans = compute_expected_spans(texts[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        assert list(row[1:5]) == [*counts, sha256(",".join(serialized_spans))]
        assert set(serialized_spans) <= set(row.spans.split(","))


def test_byte_bpe_hashes_token_ids_and_decoded_text(spark, small_dir, texts, by_ranks):
    expected = [
        (
            doc_id,
            len(ids := by_ranks(text)),
            sha256(" ".join(map(str, ids))),
            sha256(text),
        )
        for doc_id, text in texts.items()
    ]
    assert_same_rows(jobs.byte_bpe(spark, small_dir), expected)


def test_token_counts_and_token_files_match_reference_tokenizer(
    spark, small_dir, texts, by_bytes
):
    token_ids = {doc_id: by_bytes(text) for doc_id, text in texts.items()}
    expected_counts = [
        (doc_id, len(texts[doc_id].encode()), len(ids), len(ids) > 512)
        for doc_id, ids in token_ids.items()
    ]
    assert_same_rows(jobs.token_counts(spark, small_dir), expected_counts)
    offsets = accumulate((len(ids) + 1 for ids in token_ids.values()), initial=0)
    expected_records = [
        (doc_id, offset, len(token_ids[doc_id]) + 1, crc32([*token_ids[doc_id], 2]))
        for doc_id, offset in zip(token_ids, offsets)
    ]
    assert_same_rows(jobs.token_files(spark, small_dir), expected_records)


def test_packing_preserves_all_tokens(spark, small_dir, texts, by_words):
    token_ids = {doc_id: [*by_words(text), 2] for doc_id, text in texts.items()}
    segments = jobs.packing(spark, small_dir).collect()
    assert sum(segment.length for segment in segments) == sum(
        map(len, token_ids.values())
    )
    assert all(
        s.ids_crc32 == crc32(token_ids[s.doc_id][s.start : s.start + s.length])
        for s in segments
    )


def test_quality_rules_agree_with_labels(spark, medium_dir):
    labels_df = jobs.read_corpus_table(spark, medium_dir, "labels")
    scored_df = (
        jobs.quality_rules(spark, medium_dir)
        .join(labels_df, "doc_id")
        .filter("NOT base_failed")
    )
    assert np.mean([row.kept == row.quality for row in scored_df.collect()]) > 0.98


def test_url_filter_classifies_every_page(spark, small_dir):
    rows = jobs.url_filter(spark, small_dir).collect()
    assert len(rows) == jobs.read_corpus_table(spark, small_dir, "pages").count()
    assert {row.verdict for row in rows} == {"allow", "block"}
