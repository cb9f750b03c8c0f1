import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from scoreatlas.llm import jaccard_join
from scoreatlas.llm.block_product import Panel, count_overlaps
from scoreatlas.llm.jaccard_join import BlockingConfig, drop_similar, find_similar
from tests.llm.corpus import (
    make_documents_df,
    apply_random_edits,
    get_test_data_dir,
    make_edge_case_rows,
    get_query_plan,
    random_text,
    reference_shingles,
    collect_tuples,
    with_conflicting_columns,
)
from tests.support.compare import read_stored_rows

TINY_BLOCKING = BlockingConfig(
    stripe_bytes=3000,
    band_bytes=10_000,
    block_rows=8,
    block_entries=600,
    panel_rows=3,
    visitors=16,
)


def reference_jaccard_join(rows, width=5, threshold=Fraction(4, 5)):
    shingles = [reference_shingles(row[1], width) for row in rows]
    components = [{i} for i in range(len(rows))]
    degrees = Counter()
    for a, b in combinations(range(len(rows)), 2):
        min_size, max_size = sorted((len(shingles[a]), len(shingles[b])))
        if (
            min_size
            and min_size >= threshold * max_size
            and len(shingles[a] & shingles[b])
            >= threshold * len(shingles[a] | shingles[b])
        ):
            degrees.update((a, b))
            if components[a] is not components[b]:
                for member in (merged := components[a] | components[b]):
                    components[member] = merged
    for i, row in enumerate(rows):
        representative = min(
            components[i],
            key=lambda member: (rows[member][0] is None, rows[member][0], member),
        )
        yield row[0], len(shingles[i]), rows[representative][0], len(
            components[i]
        ), degrees[i], representative == i


def make_edge_case_corpus():
    rng = random.Random(5)
    template = random_text("template", 120)
    passage = random_text("passage", 70)
    chain = random_text("chain", 400).split()
    texts = [apply_random_edits(template, n, rng.randint(0, 3)) for n in range(150)]
    texts += [f"{passage} {random_text(n, rng.randint(1, 25))}" for n in range(80)]
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 300, 8)]
    # A Jaccard similarity of 8/10 is exactly at the threshold, and 7/9 is just below it.
    texts += [
        random_text("on", 14),
        random_text("on", 12),
        random_text("below", 13),
        random_text("below", 11),
    ]
    texts += [
        "A b",
        "a\n\tB ",
        "a b c",
        "É",
        "é",
        "w w w w w w w",
        "w w w w w",
        "w w w w",
    ]
    return [
        *make_edge_case_rows(),
        *zip(rng.sample(range(100, 9999), len(texts)), texts),
    ]


@pytest.mark.parametrize("density", [0.01, 0.1, 0.9])
def test_block_product_counts_shared_columns(density):
    rng = np.random.default_rng(0)
    left, right = (
        rng.random((n, 3000)) < density * rng.random(3000) for n in (90, 140)
    )

    def make_panel(matrix):
        metadata = dict.fromkeys(
            ("node", "weight", "n_shingles"), np.arange(len(matrix))
        )
        return Panel.of(
            pa.record_batch(
                metadata | {"columns": [np.flatnonzero(row) for row in matrix]}
            )
        )

    assert np.array_equal(
        count_overlaps(make_panel(left), make_panel(right)),
        left.astype(float) @ right.T,
    )


@pytest.mark.parametrize(
    ("width", "threshold", "blocking"),
    [
        (5, "0.8", BlockingConfig()),
        (5, "0.8", TINY_BLOCKING),
        (2, "0.55", TINY_BLOCKING),
    ],
)
def test_degrees_and_components_match_brute_force(spark, width, threshold, blocking):
    rows = make_edge_case_corpus()
    result_df = find_similar(
        with_conflicting_columns(make_documents_df(spark, rows)),
        width,
        float(threshold),
        blocking,
    )
    assert Counter(collect_tuples(result_df)) == Counter(
        reference_jaccard_join(rows, width, Fraction(threshold))
    )


def test_find_similar_matches_brute_force_on_sample_data(spark):
    data_dir = get_test_data_dir("sf0.001")
    rows = [
        (row["doc_id"], row["text"]) for row in read_stored_rows(data_dir, "documents")
    ]
    assert Counter(
        collect_tuples(
            find_similar(spark.read.parquet(f"{data_dir}/documents.parquet"))
        )
    ) == Counter(reference_jaccard_join(rows))


@pytest.mark.parametrize("blocking", [BlockingConfig(), TINY_BLOCKING])
def test_drop_similar_keeps_one_row_per_component(spark, capsys, blocking):
    rows = [*make_edge_case_corpus(), (2, ""), (2, "")]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    deduplicated_df = drop_similar(docs_df, blocking=blocking)
    assert deduplicated_df.schema == docs_df.schema and not re.search(
        "NestedLoop|Cartesian", get_query_plan(deduplicated_df, capsys)
    )
    expected = [
        row[:2]
        for row, reference_row in zip(rows, reference_jaccard_join(rows))
        if reference_row[-1]
    ]
    assert Counter(collect_tuples(deduplicated_df, "doc_id", "text")) == Counter(
        expected
    )


def test_drop_similar_avoids_pairing_all_blocks_of_large_group(spark, monkeypatch):
    original_as_visits = jaccard_join._as_visits
    max_pair_counts = []

    def spy_as_visits(block_pairs_df):
        pair_counts = Counter(collect_tuples(block_pairs_df, "column", "block", "team"))
        max_pair_counts.append(max(pair_counts.values(), default=0))
        return original_as_visits(block_pairs_df)

    monkeypatch.setattr(jaccard_join, "_as_visits", spy_as_visits)
    rows = [
        (n, apply_random_edits(random_text("template", 120), n, 1)) for n in range(300)
    ]
    assert collect_tuples(
        drop_similar(make_documents_df(spark, rows), blocking=TINY_BLOCKING), "doc_id"
    ) == [(0,)]
    assert max_pair_counts == [1, 0]


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        find_similar(make_documents_df(spark, []), threshold=0)
