import json
import random
from pathlib import Path

import numpy as np
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from crestcast.llm.jobs import BYTE_TOKENIZER, WORD_TOKENIZER
from crestcast.llm.lookup import PieceCache, keys_to_pieces
from crestcast.llm.pretokens import character_kinds, mark_pretoken_boundaries
from crestcast.llm.ragged import Ragged, Spans
from crestcast.llm.token_counts import count_tokens, build_pretoken_length_cache
from crestcast.llm.tokenizing import tokenize, resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SPLIT_PATTERN,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows

CHARACTERS = "  ''\n\tsrevldmtAJS1.,!éßÿ÷\u0301\u030c\u00a0\u2003😀汉Σ"
FRAGMENTS = [*CHARACTERS, "<|endoftext|>", "<|", "the"]


def generate_random_texts(n):
    rng = random.Random(0)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randrange(25))) for _ in range(n)]


def collect_token_ids_by_doc(tokens_df):
    return {
        row.doc_id: np.frombuffer(row.ids, "<u4").tolist()
        for row in tokens_df.collect()
    }


@settings(deadline=None, max_examples=300)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join)))
def test_pretokens_match_split_pattern(texts):
    rows = Ragged.from_rows([text.encode() for text in texts], "u1")
    boundaries = np.flatnonzero(mark_pretoken_boundaries(rows, character_kinds()))
    expected = [
        match.encode() for text in texts for match in regex.findall(SPLIT_PATTERN, text)
    ]
    assert Spans(rows.values, boundaries[:-1], boundaries[1:]).to_bytes() == expected


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.text("a\0", min_size=1, max_size=26).map(str.encode), max_size=9)
    )
)
def test_cache_encodes_all_pieces_when_capacity_is_exceeded(batches):
    cache = PieceCache(Spans.to_ragged, capacity=12)
    for pieces in batches:
        rows = Ragged.from_rows(pieces, "u1")
        encoded = cache.encode(Spans(rows.values, rows.offsets[:-1], rows.offsets[1:]))
        assert [bytes(row.tolist()) for row in encoded.split()] == pieces


@pytest.mark.parametrize(
    "name", [BYTE_TOKENIZER, WORD_TOKENIZER, "with a prefix space"]
)
def test_token_ids_match_reference_tokenizer_on_full_texts(spark, tmp_path, name):
    path = Path(resolve_tokenizer_path(name))
    if name == "with a prefix space":
        config = json.loads(
            Path(resolve_tokenizer_path(BYTE_TOKENIZER)).read_text(encoding="utf-8")
        )
        config["pre_tokenizer"]["add_prefix_space"] = True
        (path := tmp_path / "tokenizer.json").write_text(json.dumps(config))
    texts = [*EDGE_CASE_TEXTS, *generate_random_texts(3000)]
    tokenizer = Tokenizer.from_file(str(path))
    token_ids = collect_token_ids_by_doc(
        tokenize(make_documents_df(spark, list(enumerate(texts))), str(path))
    )
    for doc_id, text in enumerate(texts):
        assert (
            token_ids[doc_id]
            == tokenizer.encode(text or "", add_special_tokens=False).ids
        ), text


def test_edge_case_counts_match_reference_tokenizer(odd_docs, by_bytes):
    expected = [
        (doc_id, len((text or "").encode()), len(by_bytes(text)))
        for doc_id, text in make_edge_case_rows()
    ]
    assert_same_rows(
        count_tokens(odd_docs, resolve_tokenizer_path(BYTE_TOKENIZER)), expected
    )


def test_frequencies_merge_across_partitions_and_counting_avoids_shuffle(
    spark, by_bytes
):
    rows = [
        (n, f"{generate_text(n, 20)}{' often' * 9}{' frequent' * 7}") for n in range(60)
    ]
    docs_df = make_documents_df(spark, rows)
    path = resolve_tokenizer_path(BYTE_TOKENIZER)
    length_cache = build_pretoken_length_cache(docs_df.repartition(18), path, size=2)
    assert keys_to_pieces(length_cache.keys).to_bytes() == [b" often", b" frequent"]

    counts_df = count_tokens(docs_df, path, length_cache).select("doc_id", "n_tokens")
    assert "Exchange" not in counts_df._jdf.queryExecution().executedPlan().toString()
    assert_same_rows(
        counts_df, [(doc_id, len(by_bytes(text))) for doc_id, text in rows]
    )


def test_empty_input_returns_no_counts(no_docs):
    assert count_tokens(no_docs, resolve_tokenizer_path(BYTE_TOKENIZER)).collect() == []
