"""Tests for the metric-space Jaccard join against a brute-force all-pairs reference."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from lakeweir.llm import voronoi
from lakeweir.llm.components import connected_components
from lakeweir.llm.jaccard_join import (
    Similarity,
    drop_near_duplicates,
    group_near_duplicates,
    find_similar_documents,
)
from lakeweir.llm.regions import RegionLimits
from lakeweir.workspace import staging
from tests.llm.support import (
    EDGE_CASE_DOCS,
    ascii_lower,
    documents,
    random_text,
    split_words,
)
from tests.support import multiset, create_df


def linked_groups(sets: list[set], percent: int = 80) -> list[int]:
    """Label each set with the lowest index in its connected component of the similarity graph."""
    labels = list(range(len(sets)))
    for (a, left), (b, right) in combinations(enumerate(sets), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= percent * (len(left) + len(right) - overlap):
            new_label, old_label = sorted((labels[a], labels[b]))
            labels = [new_label if label == old_label else label for label in labels]
    return labels


def shingle_sets(rows) -> list[frozenset]:
    word_lists = [split_words(ascii_lower(text)) for _, text in rows]
    return [
        frozenset(tuple(w[n : n + 5]) for n in range(max(len(w) - 4, bool(w))))
        for w in word_lists
    ]


def reference_jaccard_join(rows) -> tuple[list[tuple], list[tuple]]:
    """Compute similar pairs of equivalence classes and their member rows by brute force."""
    sets = shingle_sets(rows)

    def is_similar(left: frozenset, right: frozenset) -> bool:
        return bool(left) and 100 * len(left & right) >= 80 * len(left | right)

    def get_class_id(shingles: frozenset) -> int | None:
        ids = [
            row[0]
            for row, other in zip(rows, sets)
            if other == shingles and row[0] is not None
        ]
        return min(ids, default=None)

    classes = sorted(
        set(sets), key=lambda s: (get_class_id(s) is not None, get_class_id(s) or 0)
    )
    similar_pairs = [pair for pair in combinations(classes, 2) if is_similar(*pair)]
    pairs = [
        (get_class_id(a), get_class_id(b), len(a & b) / len(a | b))
        for a, b in similar_pairs
    ]
    members = [
        (
            (
                doc_id,
                len(shingles),
                get_class_id(shingles),
                sum(is_similar(shingles, other) for other in sets) - 1,
            )
            if shingles
            else (doc_id, 0, doc_id, 0)
        )
        for (doc_id, _), shingles in zip(rows, sets)
    ]
    return pairs, members


def reference_clusters(rows) -> list[tuple]:
    sets = shingle_sets(rows)
    labels = linked_groups(sets)

    def get_min_doc_id(label: int) -> int | None:
        ids = [
            row[0]
            for row, row_label in zip(rows, labels)
            if row_label == label and row[0] is not None
        ]
        return min(ids, default=None)

    return [
        (row[0], len(shingles), get_min_doc_id(label))
        for row, shingles, label in zip(rows, sets, labels)
    ]


def generate_mutated_sets(seed: int, count: int) -> list[set]:
    """Generate sets by mutating earlier ones, covering the full range of Jaccard distances."""
    rng, sets = random.Random(seed), [set(range(40))]
    while len(sets) < count:
        parent = sorted(rng.choice(sets[-12:]))
        num_edits = rng.randrange(9)
        sets.append(
            {
                *rng.sample(parent, len(parent) - num_edits),
                *rng.sample(range(10**6), num_edits),
            }
        )
    return sets


def generate_overlapping_docs() -> list[tuple]:
    """Generate overlapping windows of one text, edits of another, and mixes of shared passages."""
    rng = random.Random(0)
    base_words = random_text(0, 900).split()
    texts = [
        " ".join(base_words[start : start + 90])
        for start in rng.sample(range(800), 110)
    ]
    for n in range(150):
        words = random_text(1, 90).split()
        for _ in range(rng.choice([1, 1, 1, 2, 3])):
            words[rng.randrange(90)] = f"edit{n % 2}"
        texts.append(" ".join(words))
    passages = [random_text(n, 25) for n in range(10, 16)]
    texts += [" ".join(rng.sample(passages, 3)) for _ in range(120)]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("percent", [50, 80, 95])
@pytest.mark.parametrize("seed", range(4))
def test_voronoi_partitioning_preserves_all_similar_pairs(seed, percent):
    raw_sets = generate_mutated_sets(seed, 300)
    sets = voronoi.BitmapSets(pa.array(map(list, raw_sets)), percent)
    labels = np.arange(300)
    region = np.random.default_rng(seed).permutation(300)
    cells = [set(cell) for cell in voronoi.split(sets, region, 16, labels.copy())]
    non_pivots = region[16:]
    _, is_similar = sets.compare(non_pivots, non_pivots)
    voronoi.join_region(sets, labels)

    assert all(
        any(set(non_pivots[pair]) <= cell for cell in cells)
        for pair in np.argwhere(is_similar)
    )
    assert labels.tolist() == linked_groups(raw_sets, percent)


@pytest.mark.parametrize("percent", [50, 80, 95])
@pytest.mark.parametrize("count", [1, 2, 16, 17, 300])
def test_region_pairs_match_brute_force(count, percent):
    raw_sets = generate_mutated_sets(count, count)
    batches = voronoi.find_region_pairs(
        voronoi.BitmapSets(pa.array(map(list, raw_sets)), percent)
    )
    actual = {
        (min(a, b), max(a, b), similarity)
        for batch in batches
        for a, b, similarity in zip(*batch)
    }

    assert actual == {
        (a, b, len(left & right) / len(left | right))
        for (a, left), (b, right) in combinations(enumerate(raw_sets), 2)
        if 100 * len(left & right) >= percent * len(left | right)
    }


@pytest.mark.parametrize("clusters", [1, 40])
def test_clustering_needs_far_fewer_comparisons_than_brute_force(monkeypatch, clusters):
    raw_sets = [[*range(n % clusters, 5_000, 100), -n - 1] for n in range(2_000)]
    sets = voronoi.BitmapSets(pa.array(raw_sets), 80)
    labels = np.arange(2_000)
    comparison_counts = []
    original_compare = sets.compare

    def count_and_compare(pivots, members):
        comparison_counts.append(len(pivots) * len(members))
        return original_compare(pivots, members)

    monkeypatch.setattr(sets, "compare", count_and_compare)
    voronoi.join_region(sets, labels)

    assert (
        labels.tolist() == [n % clusters for n in range(2_000)]
        and sum(comparison_counts) < 100 * 2_000
    )


def test_deduplication_handles_edge_cases_and_threshold_boundary(spark):
    def make_word_sequence(start: int, stop: int) -> str:
        return " ".join(f"w{n}" for n in range(start, stop))

    texts = [
        make_word_sequence(0, 14),
        make_word_sequence(0, 12).upper(),
        make_word_sequence(50, 154),
        make_word_sequence(50, 133),
    ]
    texts += ["a  B", "A b\n", "a b c", "É", "é"]
    texts += [
        EDGE_CASE_DOCS[9][1] + " more",
        random_text(3, 40),
        random_text(4, 40),
        " ",
        None,
    ]
    rows = [*EDGE_CASE_DOCS, *enumerate(texts, 100)]
    docs_df = documents(spark, rows, "id", "row", "set", "text_hash", "component_id")
    expected = reference_clusters(rows)

    assert {(101, 8, 100), (103, 79, 103), (105, 1, 104), (110, 36, 31)} <= set(
        expected
    )
    assert multiset(group_near_duplicates(docs_df)) == multiset(expected)

    duplicates = [(n, texts[n - 100]) for n in (101, 105, 109, 110)]
    duplicates += [(30, random_text(1, 40)), (None, random_text(4, 40))]
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert multiset(deduped_df.select("doc_id", "text")) == multiset(rows) - multiset(
        duplicates
    )


def test_splitting_oversized_regions_preserves_clusters(spark):
    rows = generate_overlapping_docs()
    clusters_df = group_near_duplicates(
        documents(spark, rows), Similarity(limits=RegionLimits(6, 900))
    )

    assert multiset(clusters_df) == multiset(reference_clusters(rows))


def test_join_returns_all_class_pairs_and_counts_duplicates_as_matches(spark):
    edge_case_rows = [row for row in EDGE_CASE_DOCS if len(row[1] or "") < 1_000]
    rows = [
        *generate_overlapping_docs(),
        *edge_case_rows,
        (None, random_text(1, 41)),
        (900, random_text(4, 40)),
    ]
    docs_df = documents(
        spark, rows, "node", "other", "copies", "class_id", "similarity"
    )
    result = find_similar_documents(docs_df, Similarity(limits=RegionLimits(6, 900)))
    pairs, members = reference_jaccard_join(rows)

    assert (
        (None, 30, 36 / 37) in pairs
        and (None, 37, None, 2) in members
        and len(pairs) > 500
    )
    assert multiset(result.pairs) == multiset(pairs)
    assert multiset(result.members) == multiset(members)


def test_long_chain_forms_single_connected_component(spark):
    path = random.Random(0).sample(range(200), 200)
    edges_df = create_df(
        spark,
        "a bigint, b bigint",
        *zip(path, path[1:]),
        (900, 901),
        (5, 5),
        (777, 777),
    )
    with staging() as stage:
        roots = dict(connected_components(edges_df, stage).collect())

    assert roots == dict.fromkeys(range(1, 200), 0) | {901: 900}


def test_empty_input_returns_no_rows(spark):
    empty_df = documents(spark, [])

    assert (
        group_near_duplicates(empty_df).collect()
        == drop_near_duplicates(empty_df).collect()
        == []
    )
    assert [df.collect() for df in find_similar_documents(empty_df)] == [[], []]
