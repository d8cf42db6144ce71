"""Join lookup tables of any size, such as labels or decisions, to texts without shuffling the texts.

Small tables are broadcast. For a large table, only each input row's join key and position are
shuffled and joined. The results are routed back to the row's original partition and zipped with
the input. This costs one extra input scan, but shuffles a few bytes per row instead of the whole
corpus. Lineage is preserved throughout, so lost tasks are simply recomputed.
"""

from collections.abc import Sequence
from typing import Literal

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    explode_outer,
    isnull,
    monotonically_increasing_id,
    raise_error,
    spark_partition_id,
    struct,
    when,
)

from crestcast.llm.tasks import fits_broadcast
from crestcast.operators.lookups import skew_safe_join


def join_preserving_partitions(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    how: Literal["inner", "left", "left_anti"] = "inner",
    row_bytes: Column | int = 64,
) -> DataFrame:
    """Compute ``df.join(lookup, join_keys, how)`` for wide rows and a lookup with few rows per key.

    Keys may repeat any number of times in ``df``, and null keys never match. Select the required
    columns of ``df`` first, since the non-broadcast path cannot prune them. That path also replaces
    invalid UTF-8 in string columns with U+FFFD, and raises an error if a partition of ``df``
    returns different keys when it is read again.
    """
    join_keys = list(join_keys)
    if fits_broadcast(lookup, row_bytes):
        return df.join(broadcast(lookup), join_keys, how)
    if df.isEmpty():
        return df.join(lookup.limit(0), join_keys, how)

    value_cols = [name for name in lookup.columns if name not in join_keys]
    matches = lookup.groupBy(*join_keys).agg(
        collect_list(struct(*value_cols)).alias("matches")
    )
    zipped = _attach_lookup_results(df, matches, join_keys)
    columns = [
        col("row")[name].alias(name)
        for name in dict.fromkeys([*join_keys, *df.columns])
    ]
    if how == "left_anti":
        return zipped.filter(isnull("answer.matches")).select(*columns)
    explode = F.explode if how == "inner" else explode_outer
    return zipped.withColumn("match", explode("answer.matches")).select(
        *columns, "match.*"
    )


def _attach_lookup_results(
    df: DataFrame, unique_lookup: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Pair each input ``row`` struct with its lookup result (``answer``), preserving partitions."""
    spark = df.sparkSession
    java_rdd = df._jdf.javaRDD()
    if java_rdd.rdd().outputDeterministicLevel().toString() != "DETERMINATE":
        # Row order after a shuffle can change between reads.
        java_rdd = df.sortWithinPartitions(*join_keys)._jdf.javaRDD()

    # Derive row positions from this same RDD, since a second plan might split files differently.
    positions = _java_rdd_to_dataframe(spark, java_rdd, df._jdf.encoder()).select(
        *join_keys,
        spark_partition_id().alias("part"),
        monotonically_increasing_id().alias("place")
    )
    lookup_results = (
        skew_safe_join(positions, unique_lookup, join_keys, "left")
        .repartitionById(java_rdd.getNumPartitions(), "part")
        .sortWithinPartitions("place")
        .drop("part", "place")
    )
    encoder = spark._jvm.org.apache.spark.sql.Encoders.tuple(
        df._jdf.encoder(), lookup_results._jdf.encoder()
    )
    zipped = _java_rdd_to_dataframe(
        spark, java_rdd.zip(lookup_results._jdf.javaRDD()), encoder
    ).toDF("row", "answer")
    row_key, result_key = (
        struct(*[col(side)[name] for name in join_keys]) for side in zipped.columns
    )
    mismatch = raise_error(
        "the input changed between two reads: store it in a table first"
    )
    return zipped.withColumn(
        "answer", when(row_key == result_key, col("answer")).otherwise(mismatch)
    )


def _java_rdd_to_dataframe(
    spark: SparkSession, java_rdd: JavaObject, encoder: JavaObject
) -> DataFrame:
    """Convert through the Java API, since PySpark's ``zip`` would pass every row through Python."""
    return DataFrame(
        spark._jsparkSession.createDataset(java_rdd.rdd(), encoder).toDF(), spark
    )
