"""Corpus pipeline: quality filtering, exact and near deduplication, secret masking and packing."""

from pyspark.sql import DataFrame, SparkSession

from crestcast.llm import stages

STAGES = [
    ("quality_rules", stages.filter_quality),
    ("exact_dedup", stages.remove_exact_copies),
    ("jaccard_join", stages.remove_near_copies),
    ("secret_scan", stages.mask_secrets),
    ("packing", stages.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed output.

    Each stage writes a Parquet table to ``out_dir``, which defaults to the shared directory.
    """
    return stages.run_stages(spark, STAGES, sf_dir, out_dir)
