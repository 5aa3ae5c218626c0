import random
import re
from itertools import combinations, pairwise

import pytest

from halfstar.llm import jaccard
from halfstar.llm.components import connected_components
from halfstar.llm.jaccard import JaccardJoin
from halfstar.llm.shingles import similar_pairs
from halfstar.sources.workspace import materialize, create_local_dataframe
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    make_near_duplicates,
    random_sentence,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, get_physical_plan


@pytest.mark.parametrize(("width", "threshold"), [(4, 0.85), (1, 0.7)])
def test_groups_match_brute_force(spark, monkeypatch, width, threshold):
    monkeypatch.setattr(jaccard, "_TILE_SIDE", 8)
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
        "a a a a a",
        "a a a a",
    ]
    rows = list(
        zip(random.Random(0).sample(range(-50, 2000), len(texts)), texts, strict=True)
    )
    rows += [rows[0], (rows[0][0], "the same id"), (None, rows[1][1]), (None, "no id")]

    docs = with_clashing_columns(documents(spark, rows))
    groups = JaccardJoin(width, threshold).groups(docs)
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


def test_all_links_returns_every_similar_pair_of_distinct_sets(spark):
    rows = list(
        enumerate(make_near_duplicates(1, 60, 100) + make_near_duplicates(2, 30, 100))
    )
    shingle_sets = [frozenset(brute_force.shingle_set(text, 5)) for _, text in rows]
    groups = JaccardJoin().groups(documents(spark, rows), all_links=True)
    expected_representatives = enumerate(map(shingle_sets.index, shingle_sets))
    assert_rows_equal(
        groups.members.select("doc_id", "representative_id"), expected_representatives
    )
    expected = [
        sorted((shingle_sets.index(a), shingle_sets.index(b)))
        for a, b in combinations(set(shingle_sets), 2)
        if 5 * len(a & b) >= 4 * len(a | b)
    ]
    assert_rows_equal([sorted(link[:2]) for link in groups.links.collect()], expected)


def test_threshold_is_inclusive_and_large_cluster_needs_few_links(spark, no_broadcast):
    def make_numbered_text(prefix: str, n_shingles: int) -> str:
        return " ".join(f"{prefix}{i}" for i in range(n_shingles + 3))

    texts = [
        make_numbered_text("a", 20),
        make_numbered_text("a", 17),
        make_numbered_text("b", 100),
        make_numbered_text("b", 84),
    ]
    texts += [make_numbered_text("c", 60_000), make_numbered_text("c", 59_000)]
    texts += [f"{make_numbered_text('d', 50)} copy{i}" for i in range(3_000)]
    groups = JaccardJoin(4, 0.85).groups(documents(spark, enumerate(texts)))
    sizes = groups.members.groupBy("component_id", "group_size").count()
    assert_rows_equal(
        sizes, [(0, 2, 2), (2, 1, 1), (3, 1, 1), (4, 2, 2), (6, 3_000, 3_000)]
    )
    assert groups.links.count() == 2 + 2_999


def test_deduplication_keeps_one_row_per_group(spark):
    text = random_sentence(1, 200)
    unique_rows = [(2, text), (2, "the same id"), (5, None), (6, None), (None, "no id")]
    duplicate_rows = [(2, text), (3, text + " more"), (None, text), (5, None)]
    docs = with_clashing_columns(documents(spark, duplicate_rows + unique_rows))
    deduplicated = JaccardJoin().drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_rows_equal(
        deduplicated, with_clashing_columns(documents(spark, unique_rows))
    )


def test_shuffled_chain_forms_one_component(spark):
    chain = random.Random(0).sample(range(40), 40)
    edges = create_local_dataframe(
        spark, [*pairwise(chain), (50, 51), (51, 50), (60, 60)], "a INT, b INT"
    )
    assert_rows_equal(
        connected_components(edges), [(node, 0) for node in range(1, 40)] + [(51, 50)]
    )


def test_comparison_count_is_linear_for_clusters_just_below_threshold(
    spark, monkeypatch
):
    candidate_counts = []

    def spy_similar_pairs(pairs, *args):
        candidate_counts.append(pairs.count())
        return similar_pairs(pairs, *args)

    monkeypatch.setattr(jaccard, "similar_pairs", spy_similar_pairs)
    shared_text = " ".join(f"w{i}" for i in range(100))
    suffixes = [random_sentence(n, 9) for n in (1, 2)]
    texts = [
        f"v{i} {shared_text} {suffix}" for suffix in suffixes for i in range(5_000)
    ]
    # The words that distinguish the clusters are frequent elsewhere, so prefix filtering never indexes them.
    texts += [f"{suffixes[0]} {suffixes[1]} {suffixes[0]} u{i}" for i in range(11_000)]
    groups = JaccardJoin(4, 0.85).groups(documents(spark, enumerate(texts)))
    sizes = groups.members.groupBy("component_id").count()
    assert_rows_equal(sizes, [(0, 5_000), (5_000, 5_000), (10_000, 11_000)])
    assert sum(candidate_counts) < 2 * len(texts)


def test_highly_compressible_tokens_are_not_broadcast(spark):
    token_sets = spark.range(2_000).selectExpr(
        "id key", "1000L size", "sequence(1L, 1000L) tokens"
    )
    pairs = spark.range(10**7).selectExpr("id % 2000 AS a", "id % 3 AS b")
    plan = get_physical_plan(similar_pairs(pairs, materialize(token_sets), 0.8))
    assert len(re.findall(r"(?:ShuffledHash|SortMerge)Join \[key", plan)) == 2


def test_connected_components_of_random_graph_with_hub(spark, no_broadcast):
    rng, components = random.Random(1), {node: {node} for node in range(600)}
    edges = [rng.sample(range(600), 2) for _ in range(300)] + [
        (599, n) for n in range(200, 300)
    ]
    for a, b in edges:
        components |= dict.fromkeys(merged := components[a] | components[b], merged)
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node > min(component)
    ]
    assert_rows_equal(
        connected_components(
            create_local_dataframe(spark, edges, "a BIGINT, b BIGINT")
        ),
        expected,
    )
