"""Fixtures for test documents and reference encoders loaded from ``TOKENIZER_DIR``."""

import pytest
import tiktoken
from tokenizers import Tokenizer

from crestcast.llm.byte_bpe import read_ranks
from crestcast.llm.jobs import BYTE_RANKS, BYTE_TOKENIZER, WORD_TOKENIZER
from crestcast.llm.tokenizing import resolve_tokenizer_path
from tests.llm.corpus import SPLIT_PATTERN, make_documents_df, make_edge_case_rows


@pytest.fixture(scope="session")
def odd_docs(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("odd-documents") / "documents.parquet")
    make_documents_df(spark, make_edge_case_rows()).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def no_docs(spark):
    return make_documents_df(spark, [])


@pytest.fixture(scope="session")
def by_ranks():
    tokens = read_ranks(resolve_tokenizer_path(BYTE_RANKS))
    ranks = {token: rank for rank, token in enumerate(tokens)}
    encoding = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


def _load_reference_encoder(name):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="session")
def by_bytes():
    return _load_reference_encoder(BYTE_TOKENIZER)


@pytest.fixture(scope="session")
def by_words():
    return _load_reference_encoder(WORD_TOKENIZER)
