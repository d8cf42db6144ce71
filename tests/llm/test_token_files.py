import random
from itertools import accumulate, product

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from crestcast.errors import InputError
from crestcast.llm.huffman import CanonicalCode, EncodedRows, code_lengths
from crestcast.llm.jobs import BYTE_TOKENIZER
from crestcast.llm.ragged import Ragged
from crestcast.llm.token_files import read_token_files, write_token_files
from crestcast.llm.tokenizing import tokenize, resolve_tokenizer_path
from tests.llm.corpus import make_edge_case_rows, rank
from tests.support import assert_same_rows


def pack_token_ids(ids):
    return np.array(ids, "<u4").tobytes()


@settings(deadline=None)
@given(st.lists(st.integers(1, 500), min_size=1, max_size=6), st.integers(3, 4))
def test_length_limited_code_is_optimal(counts, max_bits):
    def satisfies_kraft_inequality(lengths):
        return sum(2.0**-length for length in lengths) <= 1

    candidates = filter(
        satisfies_kraft_inequality, product(range(1, max_bits + 1), repeat=len(counts))
    )
    lengths = code_lengths(np.array(counts), max_bits)
    assert (
        satisfies_kraft_inequality(lengths)
        and 1 <= lengths.min() <= lengths.max() <= max_bits
    )
    assert lengths @ counts == min(
        np.dot(candidate, counts) for candidate in candidates
    )


def test_codes_are_canonical_and_block_decodes_from_checkpoint():
    # Expected codewords by token ID: 7 -> 0, 3 -> 10, 1 -> 110, 9 -> 111.
    code = CanonicalCode(np.array([1, 3, 7, 9]), np.array([3, 2, 1, 3]), block_ids=2)
    encoded = code.encode(Ragged.from_rows([[9, 7, 3, 1, 3]], "<u4"))
    assert encoded.payloads.values.tolist() == [0b111_0_10_11, 0b0_10_00000]
    assert encoded.checkpoints.values.tolist() == [0, 4, 9]
    second_block = EncodedRows(encoded.payloads, Ragged.from_rows([[4]], "<i8"))
    assert code.decode(second_block, np.array([2])).values.tolist() == [3, 1]


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(0, 29), max_size=40)), st.integers(1, 9))
def test_rows_round_trip_when_code_lengths_are_capped(rows, block_size):
    code = CanonicalCode(
        np.arange(30), code_lengths(3 ** np.arange(30), 12), block_size
    )
    ids = Ragged.from_rows(rows, "<u4")
    assert [
        row.tolist() for row in code.decode(code.encode(ids), ids.lengths).split()
    ] == rows


def test_edge_cases_round_trip_with_contiguous_offsets(
    spark, odd_docs, by_bytes, tmp_path
):
    write_token_files(
        tokenize(odd_docs, resolve_tokenizer_path(BYTE_TOKENIZER), end_id=2),
        str(tmp_path),
    )
    rows = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    expected = [
        (doc_id, pack_token_ids([*by_bytes(text), 2]))
        for doc_id, text in make_edge_case_rows()
    ]
    assert_same_rows([(row.doc_id, bytes(row.ids)) for row in rows], expected)
    assert [row.doc_id for row in rows] == sorted(
        (doc_id for doc_id, _ in expected), key=rank
    )
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows[:-1]),
    ]


def test_shards_are_sorted_and_compress_close_to_entropy(spark, tmp_path):
    rng = random.Random(1)
    weights = 1 / np.arange(1, 301)
    token_ids = {
        doc_id: rng.choices(range(300), weights, k=rng.randrange(900))
        for doc_id in range(200)
    }
    rows = [
        (doc_id, pack_token_ids(token_ids[doc_id]), "extra")
        for doc_id in rng.sample(list(token_ids), 200)
    ]
    rows.append((200, None, None))
    tokens_df = spark.createDataFrame(rows, "doc_id long, ids binary, shard string")
    write_token_files(tokens_df, str(tmp_path), shard_bytes=15_000)

    shards = [
        pq.read_table(path) for path in sorted(tmp_path.glob("documents/*.parquet"))
    ]
    assert len(shards) > 3
    assert [
        doc_id for shard in shards for doc_id in shard["doc_id"].to_pylist()
    ] == list(range(201))
    probabilities = weights / weights.sum()
    n_bits = sum(
        8 * len(payload) for shard in shards for payload in shard["payload"].to_pylist()
    )
    assert n_bits / sum(map(len, token_ids.values())) < 1.02 * -(
        probabilities @ np.log2(probabilities)
    )
    (row,) = read_token_files(spark, str(tmp_path), "doc_id = 170").collect()
    assert (row.start, row.ids) == (
        sum(len(token_ids[doc_id]) for doc_id in range(170)),
        pack_token_ids(token_ids[170]),
    )


def test_empty_store_round_trips_and_invalid_directories_raise(
    spark, no_docs, tmp_path
):
    tokens_df = tokenize(no_docs, resolve_tokenizer_path(BYTE_TOKENIZER))
    with pytest.raises(InputError, match="no complete token store"):
        read_token_files(spark, str(tmp_path))
    write_token_files(tokens_df, str(tmp_path))
    assert read_token_files(spark, str(tmp_path)).collect() == []
    with pytest.raises(InputError, match="not empty"):
        write_token_files(tokens_df, str(tmp_path))
