"""Score document quality using heuristic rules and n-gram similarity to trusted documents.

The score is the log-likelihood ratio of two multinomials over hashed unigrams and bigrams, one
for the trusted documents and one for the raw corpus (Xie et al., NeurIPS 2023), normalized by the
document's n-gram count. Tokens are case-sensitive, and each punctuation run is a separate token.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor, pmod, xxhash64

from crestcast.llm.documents import doc_id, text_bytes
from crestcast.llm.hashing import (
    BASE,
    interval_coverage_mask,
    hash_spans,
    is_utf8_continuation,
    mark_duplicates_in_row,
    rolling_hashes,
    translate,
    window_starts,
    find_word_spans,
)
from crestcast.llm.joins import join_preserving_partitions
from crestcast.llm.ragged import Ragged
from crestcast.llm.tasks import Batches, map_slices, make_text_udf
from crestcast.sources.folders import materialize
from crestcast.workers import PerWorker

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
SYMBOLS = b"#*$%&|<>"

# Fallback when the labels cannot determine a threshold: n-grams at half their expected rate in
# the target distribution.
DEFAULT_THRESHOLD = -0.7

_PRIOR_COUNT = 2.0
_FALSE_REJECTION_COST = 4
_NEAR_OPTIMAL_RATIO = 0.98
_SCORE_STEPS = 1000
_IS_SYMBOL = bytes(byte in SYMBOLS for byte in range(256))
_TOKEN_KINDS = bytes(
    0 if char in string.whitespace else 1 + (char in string.punctuation)
    for char in map(chr, range(256))
)
_QUALITY_RESULT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, score double"
)


@dataclass(frozen=True)
class QualityModel:
    """Log-likelihood ratios per hash bucket and the minimum score required to keep a document."""

    log_ratios: np.ndarray
    threshold: float


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, hash_bits: int = 16
) -> QualityModel:
    """Count n-grams in the full corpus and in the trusted subset, then select a score threshold.

    ``labels`` has ``doc_id`` and ``quality``. A document is trusted if all its non-null labels are
    1. The threshold is the midpoint of the near-optimal range on the labelled documents, so a
    single noisy label cannot pull it close to the good ones, and it is capped at 0. Selection uses
    two-fold cross-validation, since scoring a document against counts that include it inflates
    its score. Without trusted documents every score is 0, and only the heuristic rules reject.
    """
    is_good = (F.min(col("quality").cast("int")) == 1).alias("is_good")
    doc_labels = (
        labels.select(doc_id(), "quality").dropna().groupBy("doc_id").agg(is_good)
    )
    doc_labels = materialize(doc_labels, "quality-labels")
    texts = docs.select(
        doc_id(), text_bytes(), pmod(xxhash64(doc_id()), 2).alias("half")
    )
    labelled = join_preserving_partitions(texts, doc_labels, ["doc_id"])

    raw_counts = _count_ngrams(texts, hash_bits).sum(axis=0)
    fold_counts = _count_ngrams(labelled.filter("is_good"), hash_bits)
    held_out_ratios = np.stack(
        [_log_ratios(counts, raw_counts) for counts in fold_counts[::-1]]
    )
    threshold = _select_threshold(_score_histogram(labelled, held_out_ratios))
    return QualityModel(_log_ratios(fold_counts.sum(axis=0), raw_counts), threshold)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id``, the counts below, ``base_failed``, ``kept`` and ``score`` for each row.

    ``word_chars`` counts the code points in the ``n_words`` words, and ``n_symbols`` counts those
    in ``SYMBOLS``. ``n_dup_lines`` counts non-blank lines that duplicate an earlier line.
    ``n_repeat_words`` counts words covered by five-word windows that occur more than once in the
    text. A text fails the heuristic rules if it has fewer than ten words or over 20% repeated
    words. Any other text is kept if its score is greater than or equal to the threshold.

    A null or empty text has no words, scores 0 and fails. Long texts are never truncated. Rows are
    scored independently, including duplicates and rows with a null id. Other columns are ignored,
    and empty input returns no rows.
    """
    quality_col = _build_quality_column(docs.sparkSession, model).alias("verdict")
    return docs.select(doc_id(), quality_col).select("doc_id", "verdict.*")


def filter_by_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return the rows that :func:`score_quality` keeps, with all columns and without a shuffle."""
    return docs.filter(_build_quality_column(docs.sparkSession, model)["kept"])


def _build_quality_column(spark: SparkSession, model: QualityModel) -> Column:
    log_ratios = PerWorker(spark, np.asarray, model.log_ratios)
    threshold = model.threshold

    def evaluate_texts(texts: Ragged) -> pa.Array:
        columns = _compute_heuristic_counts(texts)
        scores = _score_texts(texts, log_ratios.get())
        columns |= {
            "kept": ~columns["base_failed"] & (scores >= threshold),
            "score": scores,
        }
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))

    return make_text_udf(spark, evaluate_texts, _QUALITY_RESULT_SCHEMA)(text_bytes())


def _compute_heuristic_counts(texts: Ragged) -> dict[str, np.ndarray]:
    spans = find_word_spans(texts)
    words = spans.by_text(hash_spans(spans), texts)
    windows = window_starts(words, REPEAT_WINDOW)
    hashes = Ragged(
        rolling_hashes(words.values, windows.values, REPEAT_WINDOW), windows.offsets
    )
    repeat_starts = windows.values[mark_duplicates_in_row(hashes, first_too=True)]
    n_repeated = words.where(
        interval_coverage_mask(len(spans), repeat_starts, repeat_starts + REPEAT_WINDOW)
    ).lengths

    lines = texts.runs(texts.values != ord("\n"))
    lines = lines[
        spans.starts.searchsorted(lines.starts) < spans.starts.searchsorted(lines.ends)
    ]
    line_hashes = lines.by_text(hash_spans(lines), texts)
    word_bytes = Ragged(spans.lengths, words.offsets).sums()
    n_words = words.lengths
    return {
        "n_words": n_words,
        "word_chars": word_bytes
        - texts.where(is_utf8_continuation(texts.values)).lengths,
        "n_symbols": texts.where(
            translate(texts.values, _IS_SYMBOL).view(bool)
        ).lengths,
        "n_dup_lines": line_hashes.where(mark_duplicates_in_row(line_hashes)).lengths,
        "n_repeat_words": n_repeated,
        "base_failed": (n_words < MIN_WORDS)
        | (100 * n_repeated > MAX_REPEAT_PERCENT * n_words),
    }


def _ngram_buckets(texts: Ragged, hash_bits: int) -> Ragged:
    """Return the unigram and bigram hash buckets of each token.

    The bigram pairs a token with the previous token, or with a start-of-text sentinel.
    """
    spans = texts.runs(translate(texts.values, _TOKEN_KINDS))
    tokens = spans.by_text(hash_spans(spans), texts)
    prev_tokens = np.append(np.uint64(0), tokens.values)
    prev_tokens[tokens.offsets] = 1
    hashes = np.column_stack(
        [tokens.values, prev_tokens[:-1] * BASE + tokens.values]
    ).ravel()
    return Ragged((hashes >> 64 - hash_bits).view(np.int64), 2 * tokens.offsets)


def _score_texts(
    texts: Ragged, log_ratios: np.ndarray, model_ids: np.ndarray | None = None
) -> np.ndarray:
    """Return each text's mean log ratio. ``model_ids`` selects a ``log_ratios`` row per text."""
    n_buckets = log_ratios.shape[-1]
    ngrams = _ngram_buckets(texts, n_buckets.bit_length() - 1)
    cells = ngrams.values + (
        0 if model_ids is None else np.repeat(model_ids * n_buckets, ngrams.lengths)
    )
    return Ragged(log_ratios.take(cells), ngrams.offsets).sums() / np.maximum(
        ngrams.lengths, 1
    )


def _count_ngrams(texts: DataFrame, hash_bits: int) -> np.ndarray:
    """Count n-grams per (fold, bucket) cell. Tasks pre-aggregate, and only totals are collected."""
    n_cells = 2 << hash_bits

    def count_partition(batches: Batches) -> Batches:
        counts = np.zeros(n_cells, np.int64)
        for batch in batches:
            ngrams = _ngram_buckets(Ragged.from_binary(batch["text"]), hash_bits)
            cells = ngrams.values + np.repeat(
                batch["half"].to_numpy() << hash_bits, ngrams.lengths
            )
            counts += np.bincount(cells, minlength=n_cells)
        yield pa.record_batch({"cell": np.flatnonzero(counts), "n": counts[counts > 0]})

    partial_counts = map_slices(
        texts.select("half", "text"), count_partition, "cell long, n long"
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(n_cells, np.int64)
    counts[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    return counts.reshape(2, -1)


def _log_ratios(target_counts: np.ndarray, raw_counts: np.ndarray) -> np.ndarray:
    """Compute log ratios with equal smoothing of both multinomials, so unseen buckets score 0."""
    expected = raw_counts * (target_counts.sum() / max(raw_counts.sum(), 1))
    return np.log(target_counts + _PRIOR_COUNT) - np.log(expected + _PRIOR_COUNT)


def _score_histogram(labelled: DataFrame, held_out_ratios: np.ndarray) -> pa.Table:
    """Count good and bad documents that pass the heuristic rules, in score bins of width 0.001.

    The score is bounded, which also bounds the number of bins.
    """
    log_ratios = PerWorker(labelled.sparkSession, np.asarray, held_out_ratios)

    def score_partition(batches: Batches) -> Batches:
        for batch in batches:
            texts = Ragged.from_binary(batch["text"])
            scores = _score_texts(texts, log_ratios.get(), batch["half"].to_numpy())
            scored_batch = pa.record_batch(
                {"is_good": batch["is_good"], "score": scores}
            )
            yield scored_batch.filter(~_compute_heuristic_counts(texts)["base_failed"])

    scored = map_slices(
        labelled.drop("doc_id"), score_partition, "is_good boolean, score double"
    )
    bins = scored.groupBy(floor(col("score") * _SCORE_STEPS).alias("step"))
    n_good = count_if("is_good")
    n_bad = count_if(~col("is_good"))
    return (
        bins.agg(n_good.alias("n_good"), n_bad.alias("n_bad")).toArrow().sort_by("step")
    )


def _select_threshold(histogram: pa.Table) -> float:
    bins, n_good, n_bad = (
        histogram[name].to_numpy() for name in ("step", "n_good", "n_bad")
    )
    gains = np.cumsum(n_bad - _FALSE_REJECTION_COST * n_good)[:-1]
    if not n_good.any() or gains.max(initial=0) <= 0:
        return DEFAULT_THRESHOLD
    near_optimal = np.flatnonzero(gains >= _NEAR_OPTIMAL_RATIO * gains.max())
    lower_bound = bins[near_optimal[0]] + 1
    upper_bound = bins[near_optimal[-1] + 1]
    return min(float(lower_bound + upper_bound) / 2 / _SCORE_STEPS, 0.0)
