"""Tokenize text with the ``tokenizers`` library, caching the token IDs of each distinct piece.

Text is split into pieces that the tokenizer encodes independently of their neighbours, so the IDs
match those from encoding the whole text. If no safe split points are known for a tokenizer, texts
are encoded whole.
"""

import json
import os
import re
from collections.abc import Callable
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from crestcast.errors import InputError
from crestcast.llm.documents import doc_id, text_bytes
from crestcast.llm.hashing import is_whitespace
from crestcast.llm.lookup import PieceCache
from crestcast.llm.pretokens import character_kinds, mark_pretoken_boundaries
from crestcast.llm.ragged import Ragged, Spans, concat_ranges
from crestcast.llm.tasks import Batches, map_slices
from crestcast.workers import PerWorker

# Tokenizer steps that lowercase text, split it into words, digits and punctuation, and drop spaces.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_STEPS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
]
_BYTE_STEPS = [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]

# Words of lowercase Latin letters, which _WORD_STEPS neither normalizes nor splits.
_PLAIN_WORD = r"\A[a-zß-öø-ÿ]+\z"

# Byte-level vocabularies map non-printable bytes to code points starting at U+0100.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_CODE_POINT = [
    0x100 + _NON_PRINTABLE_BYTES.index(b) if b in _NON_PRINTABLE_BYTES else b
    for b in range(256)
]


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    if not (folder := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise InputError("name the folder of the tokenizer files, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


def tokenize(
    docs: DataFrame, tokenizer_path: str, end_id: int | None = None
) -> DataFrame:
    """Tokenize each row, returning ``doc_id`` and ``ids`` packed as little-endian uint32 bytes.

    No special tokens are added, except ``end_id`` after each text. Null text is treated as empty.
    """
    encoder = make_document_encoder(docs.sparkSession, tokenizer_path, end_id)

    def encode(batches: Batches) -> Batches:
        for batch in batches:
            ids = encoder(Ragged.from_binary(batch["text"]))
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids.to_binary()})

    return map_slices(
        docs.select(doc_id(), text_bytes()), encode, "doc_id long, ids binary"
    )


def make_document_encoder(
    spark: SparkSession, tokenizer_path: str, end_id: int | None
) -> Callable[[Ragged], Ragged]:
    """Return a function that Spark tasks call to tokenize texts using a per-worker cache."""
    encoder_cls, *encoder_args = load_tokenizer(tokenizer_path)

    def init_worker(*args: object) -> tuple[WholeTexts, PieceCache]:
        return (tokenizer := encoder_cls(*args)), PieceCache(tokenizer.encode)

    worker_state = PerWorker(spark, init_worker, *encoder_args)

    def encode(texts: Ragged) -> Ragged:
        tokenizer, cache = worker_state.get()
        ids = cache.encode(pieces := tokenizer.cut(texts))
        offsets = ids.offsets[np.searchsorted(pieces.starts, texts.offsets)]
        if end_id is None:
            return Ragged(ids.values, offsets)
        return Ragged(
            np.insert(ids.values, offsets[1:], end_id),
            offsets + np.arange(len(offsets)),
        )

    return encode


def load_tokenizer(path: str) -> tuple[type["WholeTexts"], *tuple[object, ...]]:
    """Return the encoder class for a tokenizer file, followed by its constructor arguments."""
    tokenizer_json = Path(path).read_text(encoding="utf-8")
    config = json.loads(tokenizer_json)
    if config["model"].get("dropout"):
        raise InputError(
            f"{path} drops merges at random, so its ids cannot be repeated"
        )
    steps = _flatten_steps(config["normalizer"]) + _flatten_steps(
        config["pre_tokenizer"]
    )
    if all(map(_is_literal_special_token, config["added_tokens"])):
        if steps == _BYTE_STEPS:
            return ByteLevelEncoder, tokenizer_json, character_kinds()
        if steps == _WORD_STEPS:
            return WordEncoder, tokenizer_json
    return WholeTexts, tokenizer_json


class WholeTexts:
    """Base encoder that tokenizes whole texts, without truncation or padding."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        # Avoid oversubscription: Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

    def cut(self, texts: Ragged) -> Spans:
        return texts.runs(np.ones(len(texts.values), bool))

    def encode(self, pieces: Spans) -> Ragged:
        strings = [piece.decode() for piece in pieces.to_bytes()]
        rows = []
        for start in range(0, len(strings), 1024):
            batch = strings[start : start + 1024]
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            rows += [encoding.ids for encoding in encodings]
        return Ragged.from_rows(rows, "<i4")

    def _merge(self, pretoken: bytes) -> list[int]:
        """Encode one pre-token directly with the byte-level model, at a third of the usual cost."""
        mapped_text = pretoken.decode("latin-1").translate(_BYTE_TO_CODE_POINT)
        return [token.id for token in self._model.tokenize(mapped_text)]


class WordEncoder(WholeTexts):
    """Encoder for lowercasing tokenizers that splits into words and trailing periods or commas."""

    def cut(self, texts: Ragged) -> Spans:
        data = texts.values
        byte_classes = (~is_whitespace(data)).view(np.uint8)
        punct_indices = (
            np.flatnonzero((data[1:-1] == ord(".")) | (data[1:-1] == ord(","))) + 1
        )
        follows_letter = (data[punct_indices - 1] | 0x20) - ord("a") < 26
        byte_classes[
            punct_indices[follows_letter & (byte_classes[punct_indices + 1] == 0)]
        ] = 2
        words = Ragged(data.copy(), texts.offsets).runs(byte_classes)
        # Lowercase a leading capital, unless an accent may follow and compose differently in NFC.
        upper_indices = words.starts[data[words.starts] - ord("A") < 26]
        words.data[
            upper_indices[data.take(upper_indices + 1, mode="clip") < 0x80]
        ] |= 0x20
        return words

    def encode(self, pieces: Spans) -> Ragged:
        words = pieces.to_ragged().to_binary().view(pa.string())
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        fallback_ids = iter(super().encode(pieces[~is_plain]).to_lists().to_pylist())
        rows = [
            self._merge(piece) if plain else next(fallback_ids)
            for piece, plain in zip(pieces.to_bytes(), is_plain.tolist())
        ]
        return Ragged.from_rows(rows, "<i4")


class ByteLevelEncoder(WholeTexts):
    """Encoder for byte-level tokenizers that splits text into special tokens and pre-tokens."""

    def __init__(self, tokenizer_json: str, kinds_by_point: np.ndarray):
        super().__init__(tokenizer_json)
        self._kinds_by_point = kinds_by_point
        added = self._tokenizer.get_added_tokens_decoder()
        self._special = {
            token.content.encode(): [token_id] for token_id, token in added.items()
        }
        longest_first = sorted(self._special, key=len, reverse=True)
        self._special_pattern = re.compile(
            b"|".join(map(re.escape, longest_first)) or b"\xff"
        )

    def cut(self, texts: Ragged) -> Spans:
        match_spans = [
            match.span()
            for bounds in pairwise(texts.offsets.tolist())
            for match in self._special_pattern.finditer(texts.values, *bounds)
        ]
        special_spans = np.array(match_spans, np.int64).reshape(-1, 2)
        segments = Ragged(texts.values, np.union1d(texts.offsets, special_spans))
        is_boundary = mark_pretoken_boundaries(segments, self._kinds_by_point)
        is_boundary[
            concat_ranges(
                special_spans[:, 0] + 1, special_spans[:, 1] - special_spans[:, 0] - 1
            )
        ] = False
        boundaries = np.flatnonzero(is_boundary)
        return Spans(texts.values, boundaries[:-1], boundaries[1:])

    def encode(self, pieces: Spans) -> Ragged:
        rows = [
            self._special.get(piece) or self._merge(piece)
            for piece in pieces.to_bytes()
        ]
        return Ragged.from_rows(rows, "<i4")


def _flatten_steps(config: dict | None) -> list[dict]:
    """Flatten a normalizer or pre-tokenizer config, dropping the offset-only ``trim_offsets``."""
    steps = (
        config.get("normalizers", config.get("pretokenizers", [config]))
        if config
        else []
    )
    return [
        {name: step[name] for name in step if name != "trim_offsets"} for step in steps
    ]


def _is_literal_special_token(added: dict) -> bool:
    """Return whether a special token matches verbatim and is safe from splits and lowercasing."""
    options = [
        added[name] for name in ("single_word", "lstrip", "rstrip", "normalized")
    ]
    return not any(options) and not re.search(r"^[A-Za-z]|[\s.,]", added["content"])
