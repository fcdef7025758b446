"""Test the prefix-tree similarity join against a brute-force pairwise comparison."""

import random
import string
from itertools import combinations

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gaugecast.llm import frames, prefix_tree
from gaugecast.llm.components import connected_components
from gaugecast.llm.jaccard import drop_near_duplicates, cluster_near_duplicates
from gaugecast.llm.prefix_tree import find_similar_sets
from gaugecast.llm.queries import near_duplicate_clusters
from gaugecast.llm.queries_sql import NEAR_DUPLICATE_CLUSTERS
from gaugecast.llm.shingles import build_ordered_shingle_sets
from gaugecast.sources.scratch import materialize
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    sorted_rows,
    make_documents,
    generate_text,
    with_clashing_columns,
    split_words,
)

ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force_clusters(
    rows: list[tuple], width: int = 5, percent: int = 80
) -> list[tuple]:
    words = [
        split_words((text or "").translate(ASCII_LOWERCASE_MAP)) for _, text in rows
    ]
    shingle_sets = [
        {tuple(w[i : i + width]) for i in range(max(len(w) - width + 1, bool(w)))}
        for w in words
    ]
    clusters, degrees = [{n} for n in range(len(rows))], [0] * len(rows)
    for a, b in combinations(range(len(rows)), 2):
        if shingle_sets[a] and 100 * len(
            shingle_sets[a] & shingle_sets[b]
        ) >= percent * len(shingle_sets[a] | shingle_sets[b]):
            degrees[a], degrees[b], merged = (
                degrees[a] + 1,
                degrees[b] + 1,
                clusters[a] | clusters[b],
            )
            clusters = [
                merged if n in merged else cluster for n, cluster in enumerate(clusters)
            ]
    cluster_ids = [
        min((rows[n][0] for n in cluster if rows[n][0] is not None), default=None)
        for cluster in clusters
    ]
    return [
        (row[0], len(shingles), cluster_id, degree)
        for row, shingles, cluster_id, degree in zip(
            rows, shingle_sets, cluster_ids, degrees
        )
    ]


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = rng.choice(["x", "y", "z"])
    return " ".join(words)


def edge_case_rows() -> list[tuple]:
    words = [f"w{n}" for n in range(400)]
    long_text = generate_text("long", 60_000)
    threshold_texts = [
        " ".join(words[300:309]),
        " ".join(words[300:308]),
        " ".join(words[300:307]),
    ]
    chain = [" ".join(words[start : start + 60]) for start in range(0, 200, 5)]
    short_texts = [
        "Two Words",
        "two\n words",
        "two",
        "É",
        "é",
        "a a a a a",
        "a a a a a a a",
        "a a a a",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *threshold_texts,
        *chain,
        *short_texts,
        long_text,
        apply_random_edits(long_text, 0, 50),
    ]
    ids = random.Random(0).sample(range(-20, 200), len(texts))
    id_edge_cases = [
        (None, chain[3]),
        (None, "nobody has an id"),
        (None, "NOBODY has an id"),
        (300, "same id"),
        (300, "two"),
    ]
    return [*zip(ids, texts), *id_edge_cases, *[(301, generate_text(5, 30))] * 3]


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.sets(st.integers(0, 9), min_size=1), st.integers(0, 20)),
        min_size=2,
        max_size=12,
    ),
    st.sampled_from([30, 80, 100]),
    st.sampled_from([1, 1 << 27]),
)
def test_find_similar_sets_matches_brute_force(set_specs, percent, probe_bits):
    sets = [
        {23 * run + offset for run in runs for offset in range(23)}
        for runs, _ in set_specs
    ]
    sizes = np.array(
        [
            len(elements) + n_unshared
            for elements, (_, n_unshared) in zip(sets, set_specs)
        ]
    )
    indices = np.arange(len(sets))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(prefix_tree, "PROBE_BITS", probe_bits)
        result = list(
            find_similar_sets(
                [np.array(sorted(elements)) for elements in sets],
                sizes,
                indices[1:],
                indices,
                percent,
            )
        )
    overlaps = {(a, b): len(sets[a] & sets[b]) for a in indices[1:] for b in indices}
    expected = [
        (a, b)
        for (a, b), overlap in overlaps.items()
        if 100 * overlap >= percent * (sizes[a] + sizes[b] - overlap)
    ]
    assert sorted((a, b) for a, matches in result for b in matches) == expected


def test_edge_case_clusters_match_brute_force(spark):
    result = cluster_near_duplicates(
        with_clashing_columns(make_documents(spark, edge_case_rows()))
    )
    assert sorted_rows(result.collect()) == sorted_rows(
        brute_force_clusters(edge_case_rows())
    )


@pytest.mark.parametrize(("width", "percent"), [(5, 80), (2, 55)])
def test_splitting_skewed_groups_preserves_all_similar_pairs(
    spark, monkeypatch, width, percent
):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", 2)
    passages = [generate_text(n, 25) for n in range(5)]
    near_duplicates = [
        apply_random_edits(generate_text("hot", 90), n, n % 4) for n in range(150)
    ]
    composite_texts = [
        " ".join(random.Random(n).sample(passages, 2 + n % 4))
        + " "
        + generate_text(-n, n % 7)
        for n in range(100)
    ]
    rows = list(
        enumerate(
            [*composite_texts, *near_duplicates, *[generate_text("copied", 40)] * 120]
        )
    )
    result = cluster_near_duplicates(
        make_documents(spark, rows), width, percent, block_bytes=30_000, cell_sets=8
    )
    assert sorted_rows(result.collect()) == sorted_rows(
        brute_force_clusters(rows, width, percent)
    )


def test_templated_documents_merge_only_when_connected(spark):
    long_template = generate_text("long form", 60)
    short_template = generate_text("short form", 20)
    connected = [f"{long_template} number{n}" for n in range(60)]
    connected_via_template = [f"{short_template} a{n} b c" for n in range(20)]
    disconnected = [f"{generate_text('no blank', 20)} a{n} b c" for n in range(20)]
    rows = list(
        enumerate(
            [
                *connected,
                *connected_via_template,
                *disconnected,
                long_template,
                short_template,
                connected[0],
            ]
        )
    )
    assert sorted_rows(
        cluster_near_duplicates(make_documents(spark, rows)).collect()
    ) == sorted_rows(brute_force_clusters(rows))
    texts = make_documents(spark, enumerate(connected)).selectExpr(
        "struct(doc_id) AS member", "text"
    )
    assert (
        build_ordered_shingle_sets(texts, 5, 80, 1 << 20)
        .select("digest")
        .distinct()
        .count()
        == 1
    )


def test_deduplication_keeps_one_unmodified_row_per_cluster(spark):
    text = generate_text(1, 100)
    expected_rows = [
        (1, apply_random_edits(text, 1, 1)),
        (4, generate_text(2, 50)),
        (5, None),
        (6, None),
        (7, ""),
        (None, "alone"),
    ]
    duplicate_rows = [(2, text), (3, text), (None, text), (4, generate_text(2, 50))]
    deduplicated = drop_near_duplicates(
        with_clashing_columns(make_documents(spark, duplicate_rows + expected_rows))
    )
    assert sorted_rows(deduplicated.collect()) == sorted_rows(
        with_clashing_columns(make_documents(spark, expected_rows)).collect()
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_handles_empty_input_and_blank_documents(spark, rows):
    assert sorted_rows(
        cluster_near_duplicates(make_documents(spark, rows)).collect()
    ) == [(n, 0, n, 0) for n, _ in rows]


def test_long_shuffled_chain_forms_one_component(spark):
    nodes = random.Random(1).sample(range(300), 300)
    edges = spark.createDataFrame(
        [*zip(nodes, nodes[1:]), (500, 501), (7, 7)], "one long, other long"
    )
    assert dict(connected_components(edges, materialize).collect()) == {
        **dict.fromkeys(range(1, 300), 0),
        501: 500,
    }


def test_sample_corpus_clusters_match_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.sql(
            f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'"
        )
        expected = connection.sql(NEAR_DUPLICATE_CLUSTERS).to_arrow_table()
    assert_same_rows(
        near_duplicate_clusters(spark, str(sample_dir)).toArrow(), expected
    )
