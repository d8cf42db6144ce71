"""Allow or block URLs by rule, falling back to gradient-boosted trees on lexical features.

Everything runs in the JVM: the features are SQL expressions, and MLlib fits and applies the trees.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    explode,
    greatest,
    length,
    lit,
    log1p,
    log2,
    pmod,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    replace,
    struct,
    substring_index,
    translate,
    try_divide,
    when,
    xxhash64,
)

from crestcast.errors import InputError
from crestcast.llm.tasks import broadcast_if_small
from crestcast.sources.folders import checkpoint_rows, materialize

SUFFIXES = ("top_domain", "domain", "extension")

# Smooth each suffix's block rate with this many pseudo-observations, half of them blocked.
_PRIOR_URLS = 4
_ROWS_PER_PARTITION = 25_000


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule that matches a path prefix on a host and all its subdomains."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self):
        if self.verdict not in ("allow", "block") or not self.host:
            raise InputError(f"{self} needs a host, and the verdict allow or block")

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    """Materialized suffix counts and the fitted trees (``None`` if there was no training data)."""

    suffix_counts: DataFrame
    trees: GBTClassificationModel | None


def apply_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Return each row's ``page_id``, ``url``, ``host``, ``path``, ``rule`` and ``verdict``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#`` and is ASCII-lowercased.
    The path follows it up to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.
    The longest matching rule applies, with ties broken by longer host, then block over allow. If
    no rule matches, ``rule`` and ``verdict`` are null. The rules compile to a single expression,
    which is suitable for up to a few hundred rules.
    """
    host, path = col("host"), col("path")
    sorted_rules = sorted(
        rules, key=lambda r: (len(r.name), len(r.host), r.verdict), reverse=True
    )
    rule_exprs = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(lit(rule.name).alias("rule"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted_rules
    ]
    first_match = coalesce(
        *rule_exprs, lit(None).cast("struct<rule string, verdict string>")
    )
    rule_results = _parse_urls(pages.select("page_id", "url")).withColumn(
        "outcome", first_match
    )
    return rule_results.select("page_id", "url", "host", "path", "outcome.*")


def fit_url_model(
    pages: DataFrame,
    labelled: DataFrame,
    max_labelled: int = 200_000,
    n_trees: int = 20,
    max_depth: int = 4,
) -> UrlModel:
    """Fit a URL classifier on ``labelled`` rows ``(url, blocked)``, ignoring rows with nulls.

    Suffixes are counted over all ``pages`` and all labels. The trees are fitted on the
    ``max_labelled`` distinct URLs with the smallest hashes, and a URL counts as blocked if any of
    its labels is positive. Block rates are computed out of fold, using two folds, to prevent
    target leakage through rare suffixes. The fitted model does not depend on cluster size.
    """
    fold = pmod(xxhash64("url"), 2).cast("int")
    examples = labelled.select("url", col("blocked").cast("int")).dropna()
    examples = examples.groupBy("url").agg(F.max("blocked").alias("label"))
    examples = materialize(
        _parse_urls(examples).withColumn("half", fold), "labelled-urls"
    )
    counts = materialize(
        _count_suffixes(_parse_urls(pages.select("url")), examples), "url-suffixes"
    )
    if not (n_examples := min(examples.count(), max_labelled)):
        return UrlModel(counts, None)

    sample = examples.orderBy(xxhash64("url"), "url").limit(max_labelled)
    train_df = (
        _with_features(sample, counts, visible_half=1 - col("half"))
        .repartition(-(-n_examples // _ROWS_PER_PARTITION), "url")
        .sortWithinPartitions("url")
        .select("label", "features")
    )
    classifier = GBTClassifier(
        maxIter=n_trees, maxDepth=max_depth, stepSize=0.3, seed=0
    )
    return UrlModel(
        counts, classifier.setMinInstancesPerNode(5).fit(checkpoint_rows(train_df))
    )


def classify_urls(
    pages: DataFrame, rules: Sequence[UrlRule], model: UrlModel
) -> DataFrame:
    """Run :func:`apply_rules`, add ``block_probability`` and fill null verdicts from the model.

    If no rule matches, a URL is blocked when its probability is strictly greater than 0.5. A model
    without trees predicts 0. Null URLs are treated as empty, and URLs are never truncated. Each
    row is classified independently, including duplicates and rows with a null ID. Other columns
    are ignored, and empty input returns no rows.
    """
    rule_results = apply_rules(pages, rules)
    scored, probability = rule_results, lit(0.0)
    if model.trees is not None:
        scored = model.trees.transform(
            _with_features(rule_results, model.suffix_counts)
        )
        probability = vector_to_array(col("probability"))[1]
    model_verdict = when(col("block_probability") > 0.5, "block").otherwise("allow")
    scored = scored.select(
        *rule_results.columns, probability.alias("block_probability")
    )
    return scored.withColumn("verdict", coalesce("verdict", model_verdict))


def lexical_features() -> dict[str, Column]:
    """Return lexical feature expressions over ``url``, ``host`` and ``path``, keyed by name."""
    url, host = col("url"), col("host")
    query = regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)

    def count_matches(text: Column, pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    def digit_ratio(text: Column) -> Column:
        return count_matches(text, "[0-9]") / greatest(length(text), lit(1))

    return {
        "length": length(url),
        "host_length": length(host),
        "query_length": length(query),
        "host_depth": count_matches(host, "[^.]+"),
        "path_depth": count_matches(col("path"), "[^/]+"),
        "host_hyphens": count_matches(host, "-"),
        "digit_ratio": digit_ratio(url),
        "host_digit_ratio": digit_ratio(host),
        "entropy": _entropy(url),
        "host_entropy": _entropy(host),
        "n_parameters": count_matches(query, "[^&]+"),
        "n_escapes": count_matches(url, "%[0-9A-Fa-f]{2}"),
    }


def _parse_urls(urls: DataFrame) -> DataFrame:
    url = coalesce(col("url").cast("string"), lit(""))
    host, path = (
        regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return urls.withColumns({"url": url, "host": host, "path": path})


def _entropy(text: Column) -> Column:
    """Compute the Shannon entropy of ``text`` in bits per character."""

    def accumulate(acc: Column, char: Column) -> Column:
        n = length(text) - length(replace(text, char))
        return acc + n * log2(n)

    distinct_chars = array_distinct(regexp_extract_all(text, lit("(?s)."), 0))
    mean_log_count = try_divide(
        aggregate(distinct_chars, lit(0.0), accumulate), length(text)
    )
    return coalesce(log2(length(text)) - mean_log_count, lit(0.0))


def _suffixes() -> list[Column]:
    """Build a key for each of ``SUFFIXES``, prefixed by its type so all can share one table."""
    last_segment = substring_index("path", "/", -1)
    extension = when(last_segment.contains("."), substring_index(last_segment, ".", -1))
    values = [
        substring_index("host", ".", -1),
        substring_index("host", ".", -2),
        extension,
    ]
    return [concat_ws(" ", lit(name), value) for name, value in zip(SUFFIXES, values)]


def _count_suffixes(urls: DataFrame, examples: DataFrame) -> DataFrame:
    """Count each suffix's ``n_urls`` in the corpus, and ``n_labelled``/``n_blocked`` per fold."""
    combined = urls.unionByName(examples, allowMissingColumns=True)
    fold_filters = [col("half") == fold for fold in range(2)]
    return (
        combined.select("half", "label", explode(array(*_suffixes())).alias("suffix"))
        .groupBy("suffix")
        .agg(
            count_if(col("half").isNull()).alias("n_urls"),
            array(*map(count_if, fold_filters)).alias("n_labelled"),
            array(
                *[count_if(in_fold & (col("label") == 1)) for in_fold in fold_filters]
            ).alias("n_blocked"),
        )
    )


def _with_features(
    urls: DataFrame, suffix_counts: DataFrame, visible_half: Column | None = None
) -> DataFrame:
    def get_count(name: str) -> Column:
        fold_counts = col(name)
        total = (
            fold_counts[0] + fold_counts[1]
            if visible_half is None
            else fold_counts[visible_half]
        )
        return coalesce(total, lit(0))

    block_rate = (get_count("n_blocked") + _PRIOR_URLS / 2) / (
        get_count("n_labelled") + _PRIOR_URLS
    )
    popularity = log1p(coalesce("n_urls", lit(0)))
    lookup = broadcast_if_small(suffix_counts, 128 + length("suffix"))
    lexical = array(
        *[feature.cast("double") for feature in lexical_features().values()]
    )
    features_df = urls.withColumn("features", lexical)
    for suffix in _suffixes():
        features = concat("features", array(block_rate, popularity)).alias("features")
        features_df = features_df.withColumn("suffix", suffix).join(
            lookup, "suffix", "left"
        )
        features_df = features_df.select(*urls.columns, features)
    return features_df.withColumn("features", array_to_vector("features"))
