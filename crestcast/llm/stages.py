"""Pipeline stages that turn raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output and the data directory. All but the
last preserve their input columns, regardless of name. See each stage's underlying operator for
how it handles nulls, empty and long texts, ties, duplicate rows and empty input.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit

from crestcast.llm.documents import read_corpus_table
from crestcast.llm.exact_dedup import drop_exact_duplicates
from crestcast.llm.jaccard_join import drop_near_duplicates
from crestcast.llm.jobs import END_ID, WORD_TOKENIZER
from crestcast.llm.packing import list_pieces, pack_documents
from crestcast.llm.quality import fit_quality_model, filter_by_quality
from crestcast.llm.secret_scan import fit_secret_model, redact_secrets
from crestcast.llm.shingles import JaccardSimilarity
from crestcast.llm.tokenizing import resolve_tokenizer_path
from crestcast.sources.folders import resolve_job_folder

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop low-quality, null, empty and very short texts. Duplicate rows get the same outcome."""
    labels = read_corpus_table(spark, data_dir, "labels")
    return filter_by_quality(docs, fit_quality_model(docs, labels))


def remove_exact_copies(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate by text, keeping one row with the smallest id. Null and empty texts are equal."""
    return drop_exact_duplicates(docs)


def remove_near_copies(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep one row with the smallest id per near-duplicate cluster.

    Texts match at a Jaccard similarity of at least 80% over five-word shingles. Texts without
    words belong to no cluster and are retained. Duplicate rows are collapsed to one.
    """
    return drop_near_duplicates(
        docs, JaccardSimilarity(shingle_words=5, min_percent=80)
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Redact credentials without dropping any rows. Null texts remain null.

    If present, ``n_chars`` is adjusted by the change in text length.
    """
    model = fit_secret_model(docs)
    if "n_chars" not in docs.columns:
        return redact_secrets(docs, model)
    text_length = coalesce(length("text"), lit(0))
    redacted = redact_secrets(
        docs.withColumn("n_chars", col("n_chars") - text_length), model
    )
    return redacted.withColumn("n_chars", col("n_chars") + text_length)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack documents into sequences and return the segments with their ids.

    Every input row produces at least one segment, even if its text is empty.
    """
    return list_pieces(
        pack_documents(docs, resolve_tokenizer_path(WORD_TOKENIZER), END_ID)
    )


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    out_dir: str | None = None,
) -> DataFrame:
    """Run the stages on ``documents``. Each writes a new Parquet table for the next to read."""
    job_dir = resolve_job_folder(spark, "corpus", out_dir)
    docs = read_corpus_table(spark, data_dir)
    for name, stage in stages:
        stage(spark, docs, data_dir).write.parquet(f"{job_dir}/{name}")
        docs = spark.read.parquet(f"{job_dir}/{name}")
    return docs
