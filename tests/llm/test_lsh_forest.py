import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from halfstar.llm import set_blocks
from halfstar.llm.lsh_forest import (
    LshForest,
    common_prefix_length,
    minhash_signatures,
    tree_labels,
)
from halfstar.sources.workspace import materialize, create_local_dataframe
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    make_near_duplicates,
    random_sentence,
    with_clashing_columns,
)
from tests.support import assert_rows_equal


def make_numbered_text(prefix: str, n_shingles: int) -> str:
    return " ".join(f"{prefix}{i}" for i in range(n_shingles + 4))


@pytest.mark.parametrize(("width", "threshold"), [(5, 0.85), (1, 0.7)])
def test_groups_match_brute_force(spark, monkeypatch, width, threshold):
    monkeypatch.setattr(set_blocks, "CROWD", 6)
    monkeypatch.setattr(set_blocks, "TILE_TOKENS", 8_000)
    texts = [
        text for n in (12, 25, 40, 60, 90) for text in make_near_duplicates(n, n, 130)
    ]
    texts += [
        random_sentence(7, 40) + " " + random_sentence(seed, seed % 9)
        for seed in range(40)
    ]
    texts += 2 * EDGE_CASE_TEXTS + [
        "ONE",
        "a b",
        "b a",
        "A\tB\n",
        "É",
        "é",
        "a a a a a a",
        "a a a a a",
    ]
    rows = list(
        zip(random.Random(0).sample(range(-50, 2000), len(texts)), texts, strict=True)
    )
    rows += [rows[0], (rows[0][0], "the same id"), (None, rows[1][1]), (None, "no id")]

    forest = LshForest(width, threshold, region_size=16, n_neighbours=1)
    groups = forest.groups(with_clashing_columns(documents(spark, rows)))
    actual = groups.members.select("doc_id", "n_shingles", "component_id")
    assert_rows_equal(
        actual, brute_force.find_jaccard_components(rows, width, threshold)
    )
    shingle_sets = {
        doc_id: brute_force.shingle_set(text, width)
        for doc_id, text in rows[: len(texts)]
    }
    for a, b, similarity in groups.links.collect():
        assert (
            similarity
            == len(shingle_sets[a] & shingle_sets[b])
            / len(shingle_sets[a] | shingle_sets[b])
            >= threshold
        )


def test_threshold_is_inclusive_and_large_cluster_needs_few_links(spark, no_broadcast):
    texts = [
        make_numbered_text("a", 20),
        make_numbered_text("a", 17),
        make_numbered_text("b", 100),
        make_numbered_text("b", 84),
    ]
    texts += [make_numbered_text("c", 150_000), make_numbered_text("c", 149_000)]
    texts += [f"{make_numbered_text('d', 50)} copy{i}" for i in range(3_000)]
    groups = LshForest(5, 0.85).groups(documents(spark, enumerate(texts)))
    sizes = groups.members.groupBy("component_id", "group_size").count()
    assert_rows_equal(
        sizes, [(0, 2, 2), (2, 1, 1), (3, 1, 1), (4, 2, 2), (6, 3_000, 3_000)]
    )
    assert groups.links.count() <= 2 + 3 * 3_000


def test_deduplication_keeps_one_row_per_group_and_handles_empty_input(spark):
    text = random_sentence(1, 200)
    unique_rows = [(2, text), (2, "the same id"), (5, None), (6, None), (None, "no id")]
    duplicate_rows = [(2, text), (3, text + " more"), (None, text), (5, None)]
    deduplicated = LshForest().drop_near_duplicates(
        with_clashing_columns(documents(spark, duplicate_rows + unique_rows))
    )
    assert_rows_equal(
        deduplicated, with_clashing_columns(documents(spark, unique_rows))
    )
    assert LshForest().drop_near_duplicates(documents(spark, [])).isEmpty()


def test_label_collision_rate_is_consistent_with_jaccard_similarity():
    tokens = np.random.default_rng(0).integers(0, 2**64, (400, 100), np.uint64)
    batches = [
        (matrix.ravel(), np.full(400, matrix.shape[1]))
        for matrix in (tokens, tokens[:, :85])
    ]
    assert np.equal(
        *(minhash_signatures(*batch, 200) for batch in batches)
    ).mean() == pytest.approx(0.85, 0.01)
    n_trees = LshForest(threshold=0.85).n_trees
    full_labels, subset_labels = (
        np.array(tree_labels(*batch, n_trees, 5).to_pylist()) for batch in batches
    )
    n_collisions = (full_labels == subset_labels)[:, :n_trees].sum(axis=1)
    collision_prob = 0.85**5
    assert (
        (1 - collision_prob) ** n_trees <= 1e-6 < (1 - collision_prob) ** (n_trees - 1)
    )
    assert n_collisions.mean() == pytest.approx(n_trees * collision_prob, rel=0.05)
    assert n_collisions.var() == pytest.approx(
        n_trees * collision_prob * (1 - collision_prob), rel=0.25
    )


def test_regions_are_split_only_while_oversized(spark):
    sparse = [(1, path << 32) for path in range(10)]
    dense = [(2, prefix << 32 | suffix) for prefix in range(4) for suffix in range(10)]
    identical = [(3, 5)] * 200
    rows = [
        (key, *row, len(bucket_rows))
        for bucket_rows in (sparse, dense, identical)
        for key, row in enumerate(bucket_rows)
    ]
    entries = create_local_dataframe(
        spark, rows, "key BIGINT, bucket BIGINT, path BIGINT, n BIGINT"
    )
    regions = (
        LshForest(region_size=10).regions(entries).groupBy("bucket", "region").count()
    )
    bucket_stats = regions.groupBy("bucket").agg(count("*"), F.sum("count"))
    assert_rows_equal(bucket_stats, [(1, 1, 10), (2, 4, 40), (3, 20, 200)])
    prefix_lengths = [
        common_prefix_length(lit(0xABC000000001), lit(path))
        for path in (0xABC000000001, 1)
    ]
    prefix_lengths.append(
        common_prefix_length(lit(0xABC000000001), lit(0xABD000000001))
    )
    assert_rows_equal(spark.range(1).select(*prefix_lengths), [(12, 0, 2)])


def test_blocking_prunes_shared_passages_and_clusters_just_below_threshold(spark):
    passage_rows = [
        (1, n, n, [*range(70), *range(100 * n, 100 * n + 30)]) for n in range(1, 900)
    ]
    cluster_rows = [
        (
            2,
            key,
            -1 - key % 2,
            [*range(90), *range(-9 - key % 2 * 9, key % 2 * -9), 100 * key],
        )
        for key in range(1000, 3000)
    ]
    schema = "bucket BIGINT, key BIGINT, group BIGINT, tokens ARRAY<BIGINT>"
    token_sets = materialize(
        create_local_dataframe(spark, passage_rows + cluster_rows, schema).selectExpr(
            "*", "100L size"
        )
    )
    assert set_blocks.find_candidate_blocks(
        token_sets.drop("tokens"), token_sets, 0.85
    ).isEmpty()
    blocks = set_blocks.find_candidate_blocks(
        token_sets.drop("tokens"), token_sets, 0.8
    )
    links = set_blocks.find_block_links(blocks, token_sets, 0.8).collect()
    assert blocks.count() == len(cluster_rows) and 1 <= len(links) < 10
    assert all(a % 2 != b % 2 and similarity == 90 / 110 for a, b, similarity in links)
