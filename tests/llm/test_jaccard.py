import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_input_columns_preserved,
    collect_multiset,
    create_documents_df,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
)
from vanebook.llm import blocked_product, exchange
from vanebook.llm.blocked_product import BlockedProduct
from vanebook.llm.incidence import Incidence, find_component_roots
from vanebook.llm.jaccard import drop_near_duplicates, cluster_near_duplicates


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1) if words else 0)
    }


def brute_force(rows, width, percent):
    shingle_sets = [shingles(text, width) for _, text in rows]

    def is_near_duplicate(left, right):
        return (
            left
            and right is not left
            and 100 * len(left & right) >= percent * len(left | right)
        )

    neighbors = [
        [i for i, right in enumerate(shingle_sets) if is_near_duplicate(left, right)]
        for left in shingle_sets
    ]
    result = Counter()
    for i, (doc_id, _) in enumerate(rows):
        visited, frontier = set(), {i}
        while frontier:
            visited |= frontier
            frontier = {
                neighbor for node in frontier for neighbor in neighbors[node]
            } - visited
        component_id = min(
            (rows[node][0] for node in visited if rows[node][0] is not None),
            default=None,
        )
        result[doc_id, len(shingle_sets[i]), component_id, len(neighbors[i])] += 1
    return result


def generate_near_duplicate_groups():
    """Generate a large near-threshold cluster, exact duplicates, a long chain and unrelated texts with boilerplate."""
    texts = [
        apply_random_edits(generate_text("base", 120), i % 4, i) for i in range(150)
    ]
    texts += [
        " ".join(generate_text("chain", 400).split()[start : start + 100])
        for start in range(0, 300, 4)
    ]
    texts += [
        f"{generate_text('boilerplate', 60)} {generate_text(i, i % 40)}"
        for i in range(80)
    ]
    random.Random(1).shuffle(texts)
    return list(enumerate(texts))


def generate_dense_corpus():
    rng = random.Random(2)
    return [
        (doc_id, " ".join(rng.choices("abcdefghijkL", k=rng.randint(0, 14))))
        for doc_id in range(200)
    ]


@pytest.mark.parametrize(
    "rows, width, percent",
    [
        (generate_near_duplicate_groups(), 3, 90),
        (generate_dense_corpus(), 1, 75),
        (
            [
                *EDGE_CASE_ROWS,
                (7, generate_text("no id", 31)),
                (8, generate_text("long", 58_000)),
            ],
            5,
            80,
        ),
    ],
    ids=["families", "dense", "odd"],
)
def test_clusters_match_brute_force(spark, monkeypatch, rows, width, percent):
    monkeypatch.setattr(exchange, "TEXT_BYTES_PER_BUCKET", 20_000)
    clusters_df = cluster_near_duplicates(
        create_documents_df(spark, rows), width, percent, block_entries=5_000
    )
    assert collect_multiset(
        clusters_df, "doc_id", "n_shingles", "component_id", "n_links"
    ) == brute_force(rows, width, percent)


def generate_cluster_with_outliers():
    """Generate near-duplicates that span many blocks, plus outliers that match either one or none of them."""
    base = [f"w{i}" for i in range(40)]
    near_duplicates = [[*base, f"own{i}", f"more{i}"] for i in range(240)]
    matched_outliers = [
        [*base[: 4 * i], *base[4 * i + 8 :], *words[-2:]]
        for i, words in enumerate(near_duplicates[::30])
    ]
    unmatched_outliers = [
        [*base[:i], *base[i + 9 :], f"own{i}"] for i in range(1, 29, 4)
    ]
    return list(
        enumerate(
            map(" ".join, near_duplicates + matched_outliers + unmatched_outliers)
        )
    )


@pytest.mark.parametrize(
    "rows, width, percent, block_entries",
    [
        (generate_cluster_with_outliers(), 1, 80, 9_000),
        (generate_near_duplicate_groups(), 3, 85, 5_000),
        (generate_dense_corpus(), 1, 60, 5_000),
    ],
    ids=["strays", "families", "dense"],
)
def test_clusters_without_link_counts_match_brute_force(
    spark, monkeypatch, rows, width, percent, block_entries
):
    links_across_calls = []
    original_links_across = BlockedProduct._links_across

    def spy_links_across(product, entries):
        links_across_calls.append(entries)
        return original_links_across(product, entries)

    monkeypatch.setattr(BlockedProduct, "_links_across", spy_links_across)
    monkeypatch.setattr(blocked_product, "FEW_PARTS", 1)
    clusters_df = cluster_near_duplicates(
        create_documents_df(spark, rows),
        width,
        percent,
        block_entries,
        count_links=False,
    )
    expected = Counter(
        (*row[:3], None) for row in brute_force(rows, width, percent).elements()
    )
    assert (
        collect_multiset(clusters_df, "doc_id", "n_shingles", "component_id", "n_links")
        == expected
    )
    assert links_across_calls


def test_deduplicating_large_cluster_assigns_about_one_tile_per_document(
    spark, monkeypatch
):
    tile_row_counts = []
    original_multiply = BlockedProduct._multiply

    def spy_multiply(product, tiles):
        tile_row_counts.append(tiles.count())
        return original_multiply(product, tiles)

    monkeypatch.setattr(BlockedProduct, "_multiply", spy_multiply)
    rows = [
        (doc_id, f"{generate_text('crowd', 100)} x{doc_id}") for doc_id in range(2_000)
    ]
    assert collect_multiset(
        drop_near_duplicates(create_documents_df(spark, rows), block_entries=18_000)
    ) == Counter(rows[:1])
    assert sum(tile_row_counts) < 1.1 * len(rows)


def test_keeps_one_row_per_cluster_with_inclusive_threshold(spark):
    rows = [
        (5, "a b c d e"),
        (3, "a b c d"),
        (3, "a b c d"),
        (4, "A b c d"),
        (1, "a b c"),
        (None, "a b c"),
    ]
    unmatched_rows = [(None, "x"), (6, None), (7, " "), (7, " ")]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, rows + unmatched_rows)
    )
    deduplicated_df = drop_near_duplicates(docs_df, shingle_words=1, percent=80)
    assert deduplicated_df.columns == docs_df.columns
    assert_input_columns_preserved(deduplicated_df)
    assert collect_multiset(deduplicated_df, "doc_id", "text") == Counter(
        [(3, "a b c d"), (1, "a b c"), *unmatched_rows]
    )


def test_overlap_counts_are_correct_across_multiple_panels():
    rng = random.Random(3)
    sets = [
        sorted(rng.sample(range(5_000), size)) for size in (0, 1, 700, 2_500, 4_000)
    ]
    matrix = Incidence(np.array(sum(sets, [])), np.array([len(row) for row in sets]))
    assert matrix.overlaps(matrix).tolist() == [
        [len({*left} & {*right}) for right in sets] for left in sets
    ]


def test_component_root_is_smallest_node_id():
    assert find_component_roots(
        np.array([5, 3, 4, 6]), np.array([3, 4, 1, 2]), 7
    ).tolist() == [0, 1, 2, 1, 1, 1, 2]
