import random
import string
from collections import Counter
from itertools import combinations

from pyspark.sql.functions import col, expr

from crestcast.llm import jaccard_join, tasks
from crestcast.llm.components import connected_components
from crestcast.llm.jaccard_join import drop_near_duplicates, group_near_duplicates
from crestcast.llm.shingles import JaccardSimilarity
from crestcast.llm.voronoi import (
    TaskLimits,
    compute_pivot_overlaps,
    assign_voronoi_regions,
)
from tests.llm.corpus import (
    make_documents_df,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    rank,
    split_words,
)
from tests.support import assert_same_rows

LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def build_shingles(text, width):
    tokens = split_words((text or "").translate(LOWER_CASE))
    starts = range(max(len(tokens) - width, 0) + 1) if tokens else ()
    return {" ".join(tokens[start : start + width]) for start in starts}


def find_similar_pairs(shingle_sets, min_percent):
    return [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if (overlap := len(a & b))
        and 100 * overlap >= min_percent * (len(a) + len(b) - overlap)
    ]


def compute_expected_groups(rows, likeness):
    shingle_sets = [build_shingles(text, likeness.shingle_words) for _, text in rows]
    groups = [{index} for index in range(len(rows))]
    for i, j in find_similar_pairs(shingle_sets, likeness.min_percent):
        for member in (
            (merged := groups[i] | groups[j]) if groups[i] is not groups[j] else ()
        ):
            groups[member] = merged
    component_ids = [
        min((rows[member][0] for member in group), key=rank) for group in groups
    ]
    return [
        (doc_id, len(shingles), component_id)
        for (doc_id, _), shingles, component_id in zip(
            rows, shingle_sets, component_ids
        )
    ]


def make_adversarial_corpus():
    """Build exact and borderline duplicates, a long edit chain, boilerplate and mixed passages."""
    rng = random.Random(5)
    passages = [generate_text(100 + n, 25) for n in range(7)]
    texts = [generate_text(10, 50)] * 40 + [
        replace_random_words(generate_text(11, 70), rng.randrange(4), rng)
        for _ in range(90)
    ]
    for _ in range(80):
        texts.append(replace_random_words(texts[-1], 1, rng))
    texts += [
        f"{generate_text(12, 60)} {generate_text(200 + n // 2, rng.randrange(2, 40))}"
        for n in range(70)
    ]
    texts += [" ".join(rng.sample(passages, rng.randrange(2, 6))) for _ in range(90)]
    texts += [" ".join(rng.choices("ab", k=rng.randrange(12))) for _ in range(50)]
    return list(zip(rng.sample(range(10**6), len(texts)), texts))


def test_edge_cases_match_brute_force_reference(odd_docs):
    assert_same_rows(
        group_near_duplicates(odd_docs),
        compute_expected_groups(make_edge_case_rows(), JaccardSimilarity()),
    )


def test_oversized_regions_preserve_duplicate_groups(spark, monkeypatch):
    monkeypatch.setattr(tasks, "MAX_JOIN_SIDE_BYTES", 0)
    rows = make_adversarial_corpus()
    similarity = JaccardSimilarity(3, 85)
    groups_df = group_near_duplicates(
        make_documents_df(spark, rows), similarity, TaskLimits(12, 64, 20_000)
    )
    assert_same_rows(groups_df, compute_expected_groups(rows, similarity))


def test_join_work_is_linear_for_dense_cluster_with_many_singletons(spark, monkeypatch):
    def spy_join_leaves(leaves_df, likeness):
        row_counts.append(leaves_df.count())
        return original_join_leaves(leaves_df, likeness)

    original_join_leaves = jaccard_join._join_leaves
    row_counts = []
    rng = random.Random(0)
    monkeypatch.setattr(jaccard_join, "_join_leaves", spy_join_leaves)
    rows = [
        (
            doc_id,
            replace_random_words(generate_text(0, 100), (0, 1, 4, 5)[doc_id % 4], rng),
        )
        for doc_id in range(600)
    ]
    groups_df = group_near_duplicates(
        make_documents_df(spark, rows), JaccardSimilarity(3, 85), TaskLimits(16)
    )
    assert_same_rows(groups_df, compute_expected_groups(rows, JaccardSimilarity(3, 85)))
    assert groups_df.select("component_id").distinct().count() > 250 and sum(
        row_counts
    ) < 6 * len(rows)


def test_similar_pairs_share_a_region_and_unrelated_docs_are_unassigned(spark):
    unrelated = [(-n, generate_text(1000 + n, 80)) for n in range(1, 200)]
    rows = make_adversarial_corpus() + unrelated
    similarity = JaccardSimilarity(3, 80)
    limits = TaskLimits(30, 64, 20_000)
    members_df = make_documents_df(spark, rows).select(
        col("doc_id").alias("member"), expr("0L AS region"), col("text").cast("binary")
    )
    regions = {doc_id: set() for doc_id, _ in rows}
    overlaps_df = compute_pivot_overlaps(members_df, similarity, limits)
    for row in assign_voronoi_regions(overlaps_df, similarity, limits).collect():
        regions[row.member].add(row.region)
    similar_pairs = find_similar_pairs(
        [build_shingles(text, 3) for _, text in rows], 80
    )
    assert all(regions[rows[i][0]] & regions[rows[j][0]] for i, j in similar_pairs)
    assert not any(regions[doc_id] for doc_id, _ in unrelated)
    assert sum(map(len, regions.values())) < 1.5 * len(rows)


def test_dedup_uses_inclusive_threshold_and_keeps_one_row_per_group(spark):
    rows = [
        (5, "a b c d"),
        (5, "a b c d"),
        (6, "A B\nC D e"),
        (7, "a b c f"),
        (8, "É"),
        (9, "é"),
        (10, None),
        (11, " "),
    ]
    docs_df = make_documents_df(spark, rows)
    deduped_df = drop_near_duplicates(
        docs_df, JaccardSimilarity(shingle_words=1, min_percent=80)
    )
    assert deduped_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in deduped_df.collect()) == Counter(
        [5, 7, 8, 9, 10, 11]
    )


def test_connected_components_on_shuffled_chain_and_star_graphs(spark):
    chain = random.Random(0).sample(range(40), 40)
    edges = [*zip(chain, chain[1:]), *[(99, leaf) for leaf in range(50, 60)]]
    edges = spark.createDataFrame(map(sorted, edges), "root long, node long")
    expected = [(node, 0) for node in range(1, 40)] + [
        (n, 50) for n in (*range(51, 60), 99)
    ]
    assert_same_rows(connected_components(edges), expected)


def test_empty_input_returns_no_rows(no_docs):
    assert group_near_duplicates(no_docs).collect() == []
