"""Jobs that run each corpus operator with production settings on the tables in a data directory.

The jobs return counts and digests instead of texts and ids, which keeps results small and easy to
compare across runs. The underlying operators return the full texts, spans and ids.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from crestcast.llm.byte_bpe import decode_ids, encode_texts
from crestcast.llm.documents import read_corpus_table
from crestcast.llm.exact_dedup import group_exact_duplicates
from crestcast.llm.jaccard_join import group_near_duplicates
from crestcast.llm.packing import list_pieces, pack_documents
from crestcast.llm.quality import fit_quality_model, score_quality
from crestcast.llm.secret_scan import LEARNED, PATTERNS, find_secrets, fit_secret_model
from crestcast.llm.shingles import JaccardSimilarity
from crestcast.llm.substring_dedup import remove_repeated_passages
from crestcast.llm.token_counts import count_tokens
from crestcast.llm.token_files import read_token_files, write_token_files
from crestcast.llm.tokenizing import tokenize, resolve_tokenizer_path
from crestcast.llm.url_filter import UrlRule, apply_rules, fit_url_model, classify_urls
from crestcast.sources.folders import resolve_job_folder

BYTE_RANKS = "byte_bpe_50k.tiktoken"
BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 2

URL_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with match counts per fixed pattern."""
    docs = read_corpus_table(spark, data_dir)

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(entries, ",")

    def count_matches(kind: str) -> Column:
        return size(F.filter("spans", lambda span: span.kind == kind)).cast("long")

    pattern_spans = F.filter("spans", lambda span: span.kind != LEARNED)
    return find_secrets(docs, fit_secret_model(docs)).select(
        "doc_id",
        *[count_matches(kind).alias(f"n_{kind}") for kind in PATTERNS],
        sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def byte_bpe(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and decoded text."""
    ranks_path = resolve_tokenizer_path(BYTE_RANKS, tokenizer_dir)
    return decode_ids(
        encode_texts(read_corpus_table(spark, data_dir), ranks_path), ranks_path
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality, using those marked good in ``labels`` as the trusted target set."""
    docs = read_corpus_table(spark, data_dir)
    model = fit_quality_model(docs, read_corpus_table(spark, data_dir, "labels"))
    return score_quality(docs, model)


def token_counts(
    spark: SparkSession,
    data_dir: str,
    limit: int = 512,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents with more than ``limit`` tokens."""
    tokenizer_path = resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    counts = count_tokens(read_corpus_table(spark, data_dir), tokenizer_path)
    return counts.withColumn("over_limit", col("n_tokens") > limit)


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with a Jaccard similarity of at least 85% over four-word shingles."""
    return group_near_duplicates(
        read_corpus_table(spark, data_dir), JaccardSimilarity(4, 85)
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical one with the same text, ignoring whitespace."""
    return group_exact_duplicates(read_corpus_table(spark, data_dir))


def token_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all token ids to token files, then read back each document's offset and checksum."""
    output_path = resolve_job_folder(spark, "token-files", out_dir)
    tokenizer_path = resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    write_token_files(
        tokenize(read_corpus_table(spark, data_dir), tokenizer_path, END_ID),
        output_path,
    )
    stored = read_token_files(spark, output_path)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def url_filter(
    spark: SparkSession, data_dir: str, labels_path: str | None = None
) -> DataFrame:
    """Classify each page as allowed or blocked.

    The tree model is trained on the ``(url, blocked)`` table at ``labels_path``. If no path is
    given, URLs that match a rule provide the labels, so the model generalizes the rules to similar
    URLs.
    """
    pages = read_corpus_table(spark, data_dir, "pages")
    if labels_path:
        labelled = spark.read.parquet(labels_path)
    else:
        labelled = apply_rules(pages, URL_RULES).withColumn(
            "blocked", col("verdict") == "block"
        )
    return classify_urls(pages, URL_RULES, fit_url_model(pages, labelled)).drop("url")


def packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 4,096-token sequences and return the location of each piece."""
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    sequences = pack_documents(
        read_corpus_table(spark, data_dir), tokenizer_path, END_ID
    )
    return list_pieces(sequences).drop("ids")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen passages of 20 or more words, and hash the remaining text."""
    cleaned = remove_repeated_passages(
        read_corpus_table(spark, data_dir), window_words=20
    )
    digest = sha2("kept_text", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest)
