"""Test each pipeline stage's output. The credential and low-quality text are synthetic."""

import random

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from crestcast.sources.tables import get_table_path
from tests.llm.corpus import (
    make_documents_df,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
)

CLEAN_DOCS = {doc_id: generate_text(doc_id, 120) for doc_id in range(1000, 1100)}
LOW_QUALITY_DOCS = {
    doc_id: generate_text(doc_id, 120).replace(" ", "$$$ ")
    for doc_id in range(2000, 2012)
}
INJECTED_DOCS = {
    3000: CLEAN_DOCS[1001].replace(" ", "\n"),
    3001: replace_random_words(CLEAN_DOCS[1002], 1, random.Random(0)),
    3002: f"{generate_text(9, 120)} password=0123abcd4567",
}


def write_tables(spark, data_dir, rows):
    docs_df = make_documents_df(spark, rows).withColumn(
        "n_chars", length("text").cast("long")
    )
    docs_df.write.parquet(get_table_path(data_dir, "documents"))
    labels = [
        (doc_id, int(doc_id in CLEAN_DOCS))
        for doc_id in [*CLEAN_DOCS, *LOW_QUALITY_DOCS]
        if doc_id % 2
    ]
    labels = spark.createDataFrame(labels, "doc_id long, quality int")
    labels.write.parquet(get_table_path(data_dir, "labels"))
    return docs_df


def test_each_stage_drops_or_modifies_only_expected_docs(spark, tmp_path):
    edge_case_rows = [
        (1, None),
        (2, ""),
        (1005, CLEAN_DOCS[1005]),
        (None, generate_text(8, 120)),
        (3, generate_text(7, 200_000)),
    ]
    docs_df = write_tables(
        spark,
        tmp_path,
        [*(CLEAN_DOCS | LOW_QUALITY_DOCS | INJECTED_DOCS).items(), *edge_case_rows],
    )
    packed_df = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")

    remaining_ids = {*CLEAN_DOCS, *LOW_QUALITY_DOCS, *INJECTED_DOCS, 1, 2, 3, None}
    for (name, _), dropped_ids in zip(
        corpus_pipeline.STAGES, [{*LOW_QUALITY_DOCS, 1, 2}, {3000}, {3001}, set()]
    ):
        result_df = spark.read.parquet(f"{tmp_path}/out/{name}")
        rows = result_df.collect()
        assert result_df.dtypes == docs_df.dtypes
        assert {row.doc_id for row in rows} == (
            remaining_ids := remaining_ids - dropped_ids
        )
    texts = {row.doc_id: row.text for row in rows}
    assert len(rows) == len(remaining_ids) and all(
        row.n_chars == len(row.text) for row in rows
    )
    assert (
        texts[3002].endswith(" password=[SECRET]")
        and texts.items() >= CLEAN_DOCS.items()
    )
    assert {row.doc_id for row in packed_df.collect()} == remaining_ids


@pytest.mark.parametrize(
    ("name", "n_rows"),
    [
        ("quality_rules", 11),
        ("exact_dedup", 14),
        ("jaccard_join", 15),
        ("secret_scan", 20),
    ],
)
def test_stage_handles_edge_cases_in_isolation(spark, odd_docs, tmp_path, name, n_rows):
    write_tables(spark, tmp_path, [])
    result_df = dict(corpus_pipeline.STAGES)[name](spark, odd_docs, str(tmp_path))
    rows = result_df.collect()
    assert result_df.dtypes == odd_docs.dtypes and len(rows) == n_rows
    # The long run of "ab" in one document is detected as a hexadecimal secret.
    unmasked = {
        (row.doc_id, row.text and row.text.replace("[SECRET]", "ab" * 700))
        for row in rows
    }
    assert unmasked <= set(make_edge_case_rows())


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    write_tables(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
