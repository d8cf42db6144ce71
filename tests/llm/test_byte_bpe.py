import base64
import random
import sys

import pytest

from crestcast.errors import InputError
from crestcast.llm.byte_bpe import decode_ids, encode_texts
from crestcast.llm.jobs import BYTE_RANKS
from crestcast.llm.tokenizing import resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows, to_tuples


@pytest.fixture
def ranks():
    return resolve_tokenizer_path(BYTE_RANKS)


def test_edge_cases_match_tiktoken_and_round_trip(odd_docs, ranks, by_ranks):
    expected = [
        (doc_id, by_ranks(text), (text or "").encode())
        for doc_id, text in make_edge_case_rows()
    ]
    assert_same_rows(decode_ids(encode_texts(odd_docs, ranks), ranks), expected)


@pytest.mark.parametrize("leaf_bytes", [1, 7, 100])
def test_encoding_is_independent_of_leaf_size(spark, ranks, by_ranks, leaf_bytes):
    rng = random.Random(leaf_bytes)
    # In a periodic word, one extra leading character shifts every subsequent token.
    periodic = [
        unit * n
        for unit in ("a", "ab", " ", "\n", "-", "0", "é")
        for n in (63, 64, 1001)
    ]
    long_words = [
        "".join(rng.choices("aeinrst", k=rng.randrange(600))) for _ in range(200)
    ]
    texts = [*EDGE_CASE_TEXTS, *periodic, *long_words, generate_text(0, 2000)]
    encoded = encode_texts(
        make_documents_df(spark, list(enumerate(texts))), ranks, leaf_bytes
    )
    assert sorted(to_tuples(encoded)) == list(enumerate(map(by_ranks, texts)))


def test_unicode_pretokenization_matches_tiktoken(spark, ranks, by_ranks):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x32400),
        *range(0x32400, sys.maxunicode, 97),
    ]
    texts = [
        "".join(f"{chr(p)}'s " for p in code_points[offset::50]) for offset in range(50)
    ]
    encoded = encode_texts(make_documents_df(spark, list(enumerate(texts))), ranks)
    assert [
        doc_id for doc_id, ids in to_tuples(encoded) if ids != by_ranks(texts[doc_id])
    ] == []


def test_invalid_token_ids_decode_to_null(spark, ranks):
    rows = [
        (1, None),
        (2, [64, None]),
        (3, [-1]),
        (4, [10**6]),
        (5, []),
        (6, [64, 65, 127]),
    ]
    decoded = decode_ids(
        spark.createDataFrame(rows, "doc_id long, ids array<int>"), ranks, 1
    )
    expected = [None, None, None, None, b"", b"ab\xc3"]
    assert_same_rows(decoded, [(*row, text) for row, text in zip(rows, expected)])


def test_rejects_vocabulary_with_token_unreachable_by_merges(no_docs, tmp_path):
    tokens = [*(bytes([byte]) for byte in range(256)), b"abc"]
    lines = [
        f"{base64.b64encode(token).decode()} {rank}"
        for rank, token in enumerate(tokens)
    ]
    (tmp_path / "ranks").write_text("\n".join(lines))
    with pytest.raises(InputError, match="merges of lower rank"):
        encode_texts(no_docs, str(tmp_path / "ranks"))


def test_empty_input_returns_no_rows(no_docs, ranks):
    assert decode_ids(encode_texts(no_docs, ranks), ranks).collect() == []
