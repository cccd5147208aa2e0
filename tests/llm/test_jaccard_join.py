import random
from collections import Counter
from fractions import Fraction
from itertools import combinations
from unittest.mock import Mock

import numpy as np
import pytest

from ledgerloom.llm import jaccard_join, voronoi
from ledgerloom.llm.components import connected_components
from ledgerloom.llm.jaccard_join import (
    JoinSettings,
    count_links,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.building import make_df, collect_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    apply_random_edits,
    random_words,
    words_of,
)

PARTITIONED_SETTINGS = JoinSettings(block_bytes=9_000, region_bytes=12_000, pivots=4)
TILED_SETTINGS = JoinSettings(region_members=9, pivots=1)


def shingles(text):
    words = words_of(ascii_lower(text))
    return (
        {tuple(words[pos : pos + 5]) for pos in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_similar_pairs(sets: dict) -> dict:
    pairs = ((a, b) for a, b in combinations(sorted(sets), 2) if sets[a] & sets[b])
    similarities = {
        (a, b): Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in pairs
    }
    return {
        pair: similarity
        for pair, similarity in similarities.items()
        if similarity >= Fraction(3, 4)
    }


def reference_connected_components(nodes, links) -> dict:
    component_ids = {node: node for node in nodes}
    for a, b in links:
        min_id, max_id = sorted((component_ids[a], component_ids[b]))
        if min_id != max_id:
            component_ids = {
                node: min_id if label == max_id else label
                for node, label in component_ids.items()
            }
    return component_ids


def make_near_duplicate_docs(seed: int) -> list[list[str]]:
    """Generate star and chain clusters near the similarity threshold, plus unrelated texts that share a passage."""
    rng, texts = random.Random(seed), []
    passage = random_words(rng, 60)
    for size in (2, 3, 8, 70):
        base = random_words(rng, 120)
        texts += [apply_random_edits(rng, base, rng.randint(0, 5)) for _ in range(size)]
    for _ in range(2):
        chain = random_words(rng, 80)
        texts += [chain := apply_random_edits(rng, chain, 2) for _ in range(15)]
    suffixes = [random_words(rng, 9) for _ in range(6)]
    texts += [passage + random_words(rng, rng.randint(0, 30)) for _ in range(25)]
    texts += [
        passage[rng.randrange(45) :][: rng.randint(12, 60)] + rng.choice(suffixes)
        for _ in range(80)
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "settings", [JoinSettings(), PARTITIONED_SETTINGS], ids=["whole", "divided"]
)
def test_components_and_links_match_brute_force(spark, settings):
    texts = [
        *map(" ".join, make_near_duplicate_docs(1)),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "la " * 30_000,
        "LA la la la la",
    ]
    texts_by_id = {i * 7 - 100: text for i, text in enumerate(texts)}
    sets = {doc_id: shingles(text) for doc_id, text in texts_by_id.items()}
    links = brute_force_similar_pairs(sets)
    expected = reference_connected_components(sets, links)

    result = find_near_duplicates(documents(spark, texts_by_id.items()), settings)
    assert {row[0]: row[1:3] for row in result.documents.collect()} == {
        doc_id: (len(sets[doc_id]), expected[doc_id]) for doc_id in texts_by_id
    }
    for doc_id, other_id, similarity in result.links.collect():
        assert similarity == pytest.approx(float(links[other_id, doc_id]))


@pytest.mark.parametrize(
    "settings",
    [JoinSettings(), PARTITIONED_SETTINGS, TILED_SETTINGS],
    ids=["whole", "divided", "tiled"],
)
def test_count_links_matches_brute_force(spark, settings):
    texts = [
        *map(" ".join, make_near_duplicate_docs(2)),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    texts += random.Random(2).choices(texts, k=60)
    links = brute_force_similar_pairs(dict(enumerate(map(shingles, texts))))
    n_links = Counter(node for link in links for node in link)
    component_ids = reference_connected_components(range(len(texts)), links)
    counts_df = count_links(documents(spark, enumerate(texts)), settings).select(
        "doc_id", "component_id", "n_links"
    )
    assert sorted(counts_df.collect()) == [
        (doc_id, component_ids[doc_id], n_links[doc_id]) for doc_id in range(len(texts))
    ]


def test_count_links_keeps_intermediate_row_counts_linear(spark, monkeypatch):
    rng, row_counts = random.Random(3), {}
    for name in ("_tiles", "_join_regions"):

        def row_count_spy(*args, name=name, original=getattr(jaccard_join, name)):
            df = original(*args)
            row_counts[name] = df.count()
            return df

        monkeypatch.setattr(jaccard_join, name, row_count_spy)
    prefix = " ".join(random_words(rng, 200))
    texts = [
        f"{prefix} {doc_id}"
        + f" {' '.join(random_words(rng, 30))}" * (doc_id % 100 == 0)
        for doc_id in range(2000)
    ]
    counts_df = count_links(documents(spark, enumerate(texts)))
    assert collect_sorted_tuples(
        counts_df.groupBy("component_id", "n_links").count()
    ) == [(0, 1999, 2000)]
    assert row_counts["_tiles"] < 3 * 2000 and row_counts["_join_regions"] < 8 * 2000


@pytest.mark.parametrize("seed", range(12))
def test_join_region_preserves_connectivity_of_home_sets(seed):
    sets = dict(
        enumerate(
            {hash(shingle) for shingle in shingles(" ".join(words))}
            for words in make_near_duplicate_docs(seed)
        )
    )
    is_home = np.random.default_rng(seed).random(len(sets)) < 0.7
    space = voronoi.SetSpace(
        [np.array(list(members)) for members in sets.values()], Fraction(3, 4)
    )

    def find_links(every_link):
        matches = voronoi.join_region(space, is_home, np.arange(len(sets)), every_link)
        return {
            tuple(sorted((pivot, other)))
            for pivot, others, *_ in matches
            for other in others
        }

    links = set(brute_force_similar_pairs(sets))
    spanning_links = find_links(False)
    home_links = {(a, b) for a, b in links if is_home[a] or is_home[b]}
    component_ids = reference_connected_components(sets, spanning_links)
    assert spanning_links <= links and all(
        component_ids[a] == component_ids[b] for a, b in home_links
    )
    assert home_links <= find_links(True) <= links
    matches = voronoi.join_region(space, is_home, np.arange(len(sets)), every_link=True)
    owned_links = [
        tuple(sorted((match.pivot, other)))
        for match in matches
        for other in match.others[match.owned]
    ]
    assert sorted(owned_links) == sorted((a, b) for a, b in links if is_home[a])


def test_join_region_partitions_into_cells_and_replicates_boundary_sets(monkeypatch):
    splits, split_region = [], voronoi._cells
    monkeypatch.setattr(
        voronoi,
        "_cells",
        lambda *args: splits.append(split_region(*args)) or splits[-1],
    )
    sets = [
        np.array([hash(shingle) for shingle in shingles(" ".join(words))])
        for words in make_near_duplicate_docs(0)
    ]
    set_ids = np.arange(len(sets))
    list(
        voronoi.join_region(
            voronoi.SetSpace(sets, Fraction(3, 4)),
            set_ids >= 0,
            set_ids,
            every_link=True,
        )
    )
    assert any(
        len(cells) > 1 and not all(is_home.all() for _, is_home in cells)
        for cells in splits
    )


def test_keeps_one_row_per_component_with_inclusive_threshold(spark):
    at_threshold = "a b c d e f g"
    below_threshold = "p q r s t u"
    rows = [(1, "a b c d e f g h")] * 2 + [
        (2, at_threshold),
        (3, "p q r s t u v w"),
        (4, below_threshold),
    ]
    docs = documents(
        spark,
        [*rows, (5, None), (6, None), (None, "no id"), (7, "first"), (7, "second")],
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert collect_sorted_tuples(deduped_df.select("doc_id", "text")) == [
        rows[0],
        *rows[3:],
        (5, None),
        (6, None),
        (7, "second"),
    ]


def test_concatenated_document_is_not_replicated_to_source_regions(spark, monkeypatch):
    rng = random.Random(5)
    join_regions_spy = Mock(side_effect=jaccard_join._join_regions)
    monkeypatch.setattr(jaccard_join, "_join_regions", join_regions_spy)
    sources = [" ".join(random_words(rng, 100)) for _ in range(200)]
    assert (
        find_near_duplicates(
            documents(spark, enumerate([*sources, " ".join(sources)]))
        ).links.count()
        == 0
    )
    assert join_regions_spy.call_args.args[0].count() == 0


def test_empty_table_has_no_components(spark):
    assert find_near_duplicates(documents(spark, [])).documents.count() == 0


def test_chain_and_star_graphs_each_form_one_component(spark):
    chain = random.Random(0).sample(range(40), 40)
    links = [
        *zip(chain, chain[1:]),
        *((500, node) for node in range(100, 900)),
        (1000, 1000),
        (None, 1001),
    ]
    component_ids = dict(
        connected_components(
            make_df(spark, "a long, b long", links), "a", "b"
        ).collect()
    )
    assert component_ids == dict.fromkeys(range(1, 40), 0) | dict.fromkeys(
        range(101, 900), 100
    )
