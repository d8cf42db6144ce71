"""Document columns and keys shared by all operators, with support for null or duplicate ids."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    make_valid_utf8,
    min_by,
    struct,
    when,
    xxhash64,
)

from crestcast.llm.joins import join_preserving_partitions
from crestcast.sources.folders import materialize
from crestcast.sources.tables import get_table_path

DOCUMENT_KEY = ["rank", "variant"]

_MAX_RANK = (1 << 63) - 1


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``pages`` table."""
    return spark.read.parquet(get_table_path(data_dir, name))


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def text_bytes() -> Column:
    """Return ``text`` as UTF-8 bytes. Null becomes empty and invalid sequences become U+FFFD."""
    text = coalesce(col("text").cast("string"), lit(""))
    return make_valid_utf8(text).cast("binary").alias("text")


def with_document_key(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, binary ``text``, the original ``row`` as a struct, and ``DOCUMENT_KEY``.

    The key identifies and orders documents. ``rank`` is the id, with null ids sorted last.
    ``variant`` is 0 for a unique id and otherwise a hash of the id and text. Rows are therefore
    the same document only if both their id and text match.
    """
    rows = docs.select(doc_id(), text_bytes(), struct("*").alias("row"))
    rows = rows.withColumn("rank", coalesce("doc_id", lit(_MAX_RANK)))
    is_ambiguous = (count("*") > 1) | (count("doc_id") == 0)
    ranks = rows.groupBy("rank").agg(is_ambiguous.alias("is_ambiguous"))
    ambiguous_ids = materialize(ranks.filter("is_ambiguous"), "ambiguous-ids")
    if ambiguous_ids.isEmpty():
        return rows.withColumn("variant", lit(0).cast("long"))
    variant = when(
        col("is_ambiguous"), xxhash64("doc_id", "text").bitwiseOR(1)
    ).otherwise(0)
    rows = join_preserving_partitions(rows, ambiguous_ids, ["rank"], "left")
    return rows.withColumn("variant", variant).drop("is_ambiguous")


def deduplicate_by_key(keyed_docs: DataFrame) -> DataFrame:
    """Deduplicate :func:`with_document_key` output, shuffling only rows with ambiguous ids."""
    ambiguous_groups = keyed_docs.filter(col("variant") != 0).groupBy(
        *DOCUMENT_KEY, "doc_id", "text"
    )
    deduplicated = ambiguous_groups.agg(
        min_by("row", col("row").cast("string")).alias("row")
    )
    return keyed_docs.filter(col("variant") == 0).unionByName(deduplicated)


def exclude_documents(keyed_docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Deduplicate by key, anti-join against ``excluded`` and return the original columns."""
    excluded_keys = materialize(
        excluded.select(*DOCUMENT_KEY).distinct(), "dropped-documents"
    )
    documents = deduplicate_by_key(keyed_docs).select(*DOCUMENT_KEY, "row")
    return join_preserving_partitions(
        documents, excluded_keys, DOCUMENT_KEY, "left_anti"
    ).select("row.*")
