"""Tests for near-duplicate detection against a brute-force pairwise similarity reference."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, expr

from tests.builders import make_df, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    corpus,
    replace_random_words,
    generate_text,
    stored,
    words_of,
)
from tierwise.llm import jobs, near_dedup, probminhash
from tierwise.llm.components import connected_components
from tierwise.llm.near_dedup import Likeness, drop_near_duplicates, near_duplicates


def shingles(text, width=5):
    words = words_of(text)
    starts = range(max(1, len(words) - width + 1))
    return Counter(
        tuple(words[start : start + width]) or text or "" for start in starts
    )


def probability_jaccard(x, y):
    weights = Counter((x[element], y[element]) for element in x.keys() | y.keys())
    return sum(
        count / sum(n * max(xj / xi, yj / yi) for (xj, yj), n in weights.items())
        for (xi, yi), count in weights.items()
        if xi and yi
    )


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return sorted((node, min(members)) for node, members in components.items())


def reference_clusters(texts):
    bags = {i: shingles(text) for i, text in texts.items()}
    inverted_index = defaultdict(list)
    for doc_id, bag in bags.items():
        for shingle in bag:
            inverted_index[shingle].append(doc_id)
    pairs = {
        pair
        for ids in {*map(tuple, inverted_index.values())}
        for pair in combinations(ids, 2)
    }
    edges = [
        (a, b) for a, b in pairs if probability_jaccard(bags[a], bags[b]) >= 0.8 - 1e-9
    ]
    return reference_connected_components(texts, edges)


@pytest.fixture(scope="module")
def weighted_texts():
    rng = random.Random(1)
    return [
        " ".join(rng.choices("abcdefgh", range(1, 9), k=rng.randint(1, 40)))
        for _ in range(25)
    ]


def test_similarity_matches_reference_and_respects_upper_bound(
    weighted_texts, monkeypatch
):
    monkeypatch.setattr(probminhash, "_MATRIX_CELLS", 75)
    bags = Likeness(shingle_words=1).shingles(pa.array(weighted_texts))
    upper_bounds = probminhash.similarity_upper_bounds(bags)
    for i, j in combinations(range(len(bags)), 2):
        expected = probability_jaccard(
            *(shingles(weighted_texts[index], 1) for index in (i, j))
        )
        assert probminhash.probability_jaccard_similarity(bags, i, j) == pytest.approx(
            expected
        )
        assert upper_bounds[i, j] >= expected - 1e-12


def test_signature_match_rate_approximates_weighted_similarity(weighted_texts):
    texts = [
        *weighted_texts,
        generate_text(1, 9000),
        replace_random_words(generate_text(1, 9000), 1, 2000),
    ]
    bags = Likeness(shingle_words=1).shingles(pa.array(texts))
    signatures = probminhash.compute_signatures(bags, 4096)
    for i, j in combinations(range(len(bags)), 2):
        match_rate = np.mean(signatures[i] == signatures[j])
        assert match_rate == pytest.approx(
            probminhash.probability_jaccard_similarity(bags, i, j), abs=0.035
        )


def test_signature_is_independent_of_other_texts_in_batch():
    def compute_text_signatures(texts):
        return probminhash.compute_signatures(
            Likeness().shingles(pa.array(texts)), 192
        ).tolist()

    texts = [
        generate_text(seed, word_count)
        for seed, word_count in enumerate([0, 1, 7, 300, 5000])
    ]
    assert compute_text_signatures(texts) == [
        compute_text_signatures([text])[0] for text in texts
    ]


def test_sample_corpus_clusters_match_pairwise_reference(spark, medium_dir):
    actual = collect_sorted_rows(jobs.near_duplicate_classes(spark, medium_dir))
    assert [row[:2] for row in actual] == reference_clusters(
        stored(medium_dir, "documents", "doc_id")
    )
    assert all(is_kept == (doc_id == class_id) for doc_id, class_id, is_kept in actual)


def test_no_edges_are_lost_when_groups_span_multiple_cells():
    base_text = generate_text(1, 200)
    shared_prefix = generate_text(2, 150)
    revisions = [generate_text(3, 200)]
    for step in range(25):
        revisions.append(replace_random_words(revisions[-1], 1000 + step, 3))
    texts = [
        *(replace_random_words(base_text, seed, 1 + seed % 5) for seed in range(90)),
        *(
            f"{shared_prefix} {generate_text(100 + seed // 2, 25)} end{seed}"
            for seed in range(60)
        ),
        *revisions,
        *[base_text] * 40,
        *EDGE_CASE_TEXTS * 2,
    ]
    random.Random(1).shuffle(texts)
    clusters_df = near_duplicates(corpus(texts), cell_load=3)
    assert collect_sorted_rows(clusters_df, "doc_id", "class_id") == reference_clusters(
        dict(enumerate(texts))
    )


def test_pair_matches_at_threshold_but_not_below():
    def truncate_to_shingles(text, shingle_count):
        return " ".join(text.split()[: shingle_count + 4])

    at_threshold = generate_text(1, 104)
    below_threshold = generate_text(2, 104)
    docs = corpus(
        [
            at_threshold,
            truncate_to_shingles(at_threshold, 80),
            below_threshold,
            truncate_to_shingles(below_threshold, 79),
        ]
    )
    assert collect_sorted_rows(drop_near_duplicates(docs), "doc_id") == [
        (0,),
        (2,),
        (3,),
    ]


def test_templated_texts_are_grouped_around_most_central_document():
    texts = {
        n: f"{generate_text(1, 204)} {generate_text(100 + n, 5 + (n + 7) % 60)}"
        for n in range(60)
    }
    members_df = make_df(
        "doc_id long, centrality long, load double", [(n, n, 1.0) for n in texts]
    )
    grouped = near_dedup._group_by_rare_shingles(
        corpus(texts), Likeness(), members_df
    ).collect()
    central_shingles = shingles(
        texts[max(grouped, key=lambda member: member.centrality).doc_id]
    )
    similar_ids = {
        n
        for n in texts
        if probability_jaccard(central_shingles, shingles(texts[n])) >= 0.8 - 1e-9
    }
    assert {member.doc_id for member in grouped} == similar_ids
    assert (
        similar_ids
        == {
            doc_id
            for doc_id, cluster_id in reference_clusters(texts)
            if cluster_id == 0
        }
        != {*texts}
    )


def test_config_rejects_low_recall_banding_and_invalid_threshold():
    assert Likeness(threshold=0.5, bands=64, band_rows=3).registers == 192
    with pytest.raises(ValueError, match="miss 60.4%"):
        Likeness(threshold=0.5)
    with pytest.raises(ValueError, match="at most 1"):
        Likeness(threshold=80)


def test_connected_components_of_long_paths_stars_and_cycles():
    nodes = random.Random(1).sample(range(-500, 500), 200)
    path = nodes[:100]
    star = nodes[100:180]
    cycle = nodes[180:]
    edges = [
        *zip(path, path[1:]),
        *((max(star), n) for n in star),
        *zip(cycle, cycle[1:] * 2),
    ]
    components_df = connected_components(make_df("doc_id long, linked_id long", edges))
    assert collect_sorted_rows(components_df) == reference_connected_components(
        nodes, edges
    )


def test_long_revision_chain_forms_single_component(spark):
    edges_df = spark.range(50_000).select(
        col("id").alias("doc_id"), expr("id + 1 AS linked_id")
    )
    assert collect_sorted_rows(
        connected_components(edges_df).groupBy("component").count()
    ) == [(0, 50_001)]
