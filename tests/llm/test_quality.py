import re
from collections import Counter

import numpy as np
import pytest

from scoreatlas.llm.quality import (
    filter_quality,
    resolve_group_quartiles,
    evaluate_quality,
    compute_quality_metrics,
    build_quantile_sketches,
)
from tests.llm.corpus import (
    make_documents_df,
    get_test_data_dir,
    make_edge_case_rows,
    random_text,
    collect_tuples,
    with_conflicting_columns,
    words_of,
)
from tests.support.compare import read_stored_rows

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_quality_counts(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def test_counts_and_filter_on_edge_case_rows(spark):
    rows = [
        *make_edge_case_rows(),
        (20, "a a a a a a"),
        (21, "one line\none line\r\n \n \none line\n<#> é$"),
        (22, f"a b c d e {random_text(1, 40)} a b c d e"),
        (23, f"a b c d e {random_text(1, 39)} a b c d e"),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    evaluated_df = evaluate_quality(docs_df)
    filtered_df = filter_quality(docs_df)
    assert Counter(collect_tuples(evaluated_df, *BASE_COLUMNS)) == Counter(
        (row[0], *reference_quality_counts(row[1])) for row in rows
    )
    assert sorted(
        collect_tuples(evaluated_df.filter("doc_id IN (22, 23)"), "doc_id", "kept")
    ) == [(22, True), (23, False)]
    assert filtered_df.schema == docs_df.schema
    assert Counter(collect_tuples(filtered_df, "doc_id")) == Counter(
        collect_tuples(evaluated_df.filter("kept"), "doc_id")
    )


def test_thresholds_are_per_source_with_language_fallback_for_small_sources(spark):
    def make_tabular_text(seed):
        return random_text(seed, 60).replace(" ", "| ")

    rows = [(n, random_text(n, 60), "en", "prose") for n in range(200)]
    rows += [(1000 + n, make_tabular_text(n), "en", "tables") for n in range(40)]
    rows += [
        (-1, make_tabular_text(0), "en", "prose"),
        (-2, make_tabular_text(0), "en", None),
        (-3, random_text(0, 60).upper(), None, "new"),
    ]
    rejected = dict(
        collect_tuples(
            evaluate_quality(make_documents_df(spark, rows)).filter("NOT kept"),
            "doc_id",
            "failed_rules",
        )
    )
    assert rejected == {-1: ["symbols"], -2: ["symbols"], -3: ["capitals"]}


def test_merged_sketches_estimate_quartiles_within_one_percent(spark):
    rows = [
        (n, random_text(n, 20) + " " + "y" * 7 * n, "en", "web") for n in range(1, 102)
    ]
    sketches = [
        build_quantile_sketches(
            compute_quality_metrics(make_documents_df(spark, batch))
        )
        for batch in (rows[:30], rows[30:])
    ]
    word_length_quartiles, *_ = (
        resolve_group_quartiles(sketches[0].union(sketches[1])).first().quartiles
    )
    expected = np.quantile(
        [reference_quality_counts(row[1])[1] / 21 for row in rows],
        [0.25, 0.75],
        method="inverted_cdf",
    )
    assert list(word_length_quartiles) == pytest.approx(expected, rel=0.01)


def test_rejects_labelled_low_quality_documents_and_keeps_clean_ones(spark):
    data_dir = get_test_data_dir()
    evaluated_df = evaluate_quality(spark.read.parquet(f"{data_dir}/documents.parquet"))
    expected = [
        (row["doc_id"], *reference_quality_counts(row["text"]))
        for row in read_stored_rows(data_dir, "documents")
    ]
    assert sorted(collect_tuples(evaluated_df, *BASE_COLUMNS)) == sorted(expected)
    kept_by_doc_id = dict(
        collect_tuples(evaluated_df.filter("n_words >= 10"), "doc_id", "kept")
    )
    confusion_matrix = Counter(
        (row["quality"], kept_by_doc_id[row["doc_id"]])
        for row in read_stored_rows(data_dir, "labels")
        if row["doc_id"] in kept_by_doc_id
    )
    assert (
        confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
        and confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]
    )


def test_handles_empty_input(spark):
    assert collect_tuples(evaluate_quality(make_documents_df(spark, []))) == []
