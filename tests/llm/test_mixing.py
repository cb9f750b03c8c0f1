import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scoreatlas.llm.mixing import (
    MixConfig,
    assign_round_robin_weights,
    fit_budget,
    solve_knapsack,
    mix_sources,
    plan_mix,
)
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    get_query_plan,
    random_text,
    collect_tuples,
    with_conflicting_columns,
    words_of,
)


def reference_target_sizes(sizes):
    weights = {
        source: i % 3 + 1
        for i, source in enumerate(sorted(sizes, key=lambda name: (name is None, name)))
    }
    capped = {}
    while True:
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(
            weights[s] for s in sizes if s not in capped
        )
        newly_capped = {
            s: 3 * sizes[s]
            for s in sizes
            if s not in capped and scale * weights[s] > 3 * sizes[s]
        }
        if not newly_capped:
            return {
                source: capped.get(source, scale * weights[source]) for source in sizes
            }
        capped |= newly_capped


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(0, 40), st.integers(1, 5), min_size=1, max_size=4),
    st.integers(0, 300),
)
def test_knapsack_finds_total_closest_to_budget(counts_by_size, budget):
    sizes = np.array(list(counts_by_size))
    counts = np.array(list(counts_by_size.values()))
    selected_counts = solve_knapsack(sizes, counts, budget)
    totals = {
        int(sizes @ choice) for choice in product(*[range(n + 1) for n in counts])
    }
    assert (selected_counts <= counts).all()
    assert sizes @ selected_counts == min(
        totals, key=lambda total: (abs(total - budget), total)
    )


def test_large_budget_is_met_exactly_and_preserves_size_distribution():
    sizes = np.arange(20, 20_000, 7)
    counts = 10**10 // sizes
    budget = int(sizes @ counts) // 3 + 1
    selected_counts = fit_budget(sizes, counts, budget)
    assert sizes @ selected_counts == budget
    assert selected_counts / counts == pytest.approx(1 / 3, abs=1e-3)


def test_sources_reach_targets_regardless_of_partitioning(spark):
    rng = random.Random(3)
    sources = (
        ["hot"] * 400
        + ["B"] * 150
        + ["a"] * 100
        + ["é"] * 20
        + ["tiny"] * 2
        + [None] * 120
    )
    rows = [
        (n, random_text(n, rng.choice([12, rng.randint(1, 90)])), "en", source)
        for n, source in enumerate(sources)
    ]
    rows.append((len(rows), None, "en", "wordless"))
    docs_df = make_documents_df(spark, rows)
    weights_df = assign_round_robin_weights(docs_df, (1, 2, 3))
    plan = sorted(collect_tuples(plan_mix(docs_df, weights_df)))
    assert plan == sorted(
        collect_tuples(
            plan_mix(make_documents_df(spark, rows[::-1], partitions=7), weights_df)
        )
    )

    sizes, sampled_words = Counter(), Counter()
    for _, text, _, source in rows:
        sizes[source] += len(words_of(text))
    targets = reference_target_sizes(sizes)
    for (_, text, _, source), (_, size, source_size, target, words, copies) in zip(
        rows, plan, strict=True
    ):
        assert (size, source_size, target) == (
            len(words_of(text)),
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert words == copies * size and 0 <= copies <= 3
        sampled_words[source] += words
    assert targets["tiny"] == 3 * sizes["tiny"]
    assert dict(sampled_words) == pytest.approx(targets, abs=0.5)


def test_mixed_corpus_matches_plan_on_edge_case_rows(spark):
    docs_df = with_conflicting_columns(make_documents_df(spark, make_edge_case_rows()))
    weights_df = spark.createDataFrame(
        [("web", 1.0), ("web", 2.0), ("books", 1.0), ("Web", None)],
        "source string, weight double",
    )
    plan_df = plan_mix(docs_df, weights_df, MixConfig(share=2))
    mixed_df = mix_sources(docs_df, weights_df, MixConfig(share=2))
    copies = Counter(
        doc_id
        for doc_id, n in collect_tuples(plan_df, "doc_id", "copies")
        for _ in range(n)
    )
    assert (
        plan_df.count() == len(make_edge_case_rows())
        and mixed_df.schema == docs_df.schema
    )
    assert Counter(doc_id for (doc_id,) in collect_tuples(mixed_df, "doc_id")) == copies
    assert (copies[9], copies[8], copies[-(2**63)]) == (3, 0, 2)


def test_text_is_shuffled_only_once(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    docs_df = session.range(10).selectExpr(
        "id AS doc_id", "string(id) AS text", "string(id % 2) AS source"
    )
    plan = get_query_plan(
        mix_sources(docs_df, assign_round_robin_weights(docs_df, (1, 2))), capsys
    )
    assert plan.split("Range (")[0].count("Exchange") == 1


def test_handles_empty_input(spark):
    assert (
        collect_tuples(
            plan_mix(
                make_documents_df(spark, []),
                assign_round_robin_weights(make_documents_df(spark, []), (1,)),
            )
        )
        == []
    )
