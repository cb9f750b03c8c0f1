from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from scoreatlas.llm import kneser_ney
from scoreatlas.llm.kneser_ney import (
    BASE_TERM_KEY,
    WORD_BITS,
    extract_bigrams,
    fit_language_models,
    term_keys,
)
from scoreatlas.llm.queries import toxicity_scores
from scoreatlas.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.corpus import (
    make_documents_df,
    get_test_data_dir,
    make_edge_case_rows,
    get_query_plan,
    random_text,
    collect_tuples,
    with_conflicting_columns,
)
from tests.support.compare import read_stored_rows


def make_text_containing(seed, phrase):
    return " ".join(
        [
            random_text(f"{seed}a", 20, "abcd"),
            phrase,
            random_text(f"{seed}b", 20, "abcd"),
        ]
    )


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, toxic int")


def fitted_model(spark):
    # Synthetic toxic phrases: a single word, and a bigram that is toxic only in this word order.
    phrases = ["zorkle", "mud head", "head mud", "", "mud", "head", "", ""]
    rows = [(n, make_text_containing(n, phrases[n % 8])) for n in range(800)]
    return fit_toxicity(
        make_documents_df(spark, rows),
        make_labels_df(spark, [(n, int(n % 8 < 2)) for n in range(800)]),
    )


@pytest.fixture(scope="module")
def model(spark):
    return fitted_model(spark)


def test_score_depends_on_words_and_word_order(spark, model):
    texts = [
        make_text_containing("new", phrase)
        for phrase in ("ZORKLE!", "mud, head", "head mud", "unheard words", "")
    ]
    scored_df = score_toxicity(make_documents_df(spark, enumerate(texts)), model)
    scores = [
        score for _, score in sorted(collect_tuples(scored_df, "doc_id", "score"))
    ]
    assert min(scores[:2]) > 0.7 and max(scores[2:]) < 0.3


@pytest.fixture(scope="module")
def terms(model):
    return {
        key: np.array(log_values)
        for key, *log_values in collect_tuples(model.language_models.terms)
    }


def log_probabilities(terms, bigrams):
    return np.array(
        [
            sum(terms.get(key, 0) for key in (BASE_TERM_KEY, *keys))
            for keys in zip(*term_keys(bigrams))
        ]
    )


def test_conditional_probabilities_sum_to_one_in_both_models(terms):
    words = [~key for key in terms if 0 <= ~key < 1 << WORD_BITS]
    contexts = {key >> WORD_BITS for key in terms if key >= 0}
    oov_word = np.setdiff1d(np.arange(len(words) + 1), words)[0]
    assert words and contexts
    for context in [*contexts, oov_word]:
        probabilities = np.exp(
            log_probabilities(terms, context << WORD_BITS | np.append(words, oov_word))
        )
        assert probabilities.sum(axis=0) == pytest.approx([1, 1])


def test_log_likelihood_is_mean_of_bigram_log_probabilities(spark, model, terms):
    texts = [
        "",
        "zorkle",
        "mud head mud head",
        make_text_containing("new", "zorkle mud head"),
    ]
    scored_df = score_toxicity(make_documents_df(spark, enumerate(texts)), model)
    for doc_id, *actual in collect_tuples(
        scored_df, "doc_id", "ordinary_log_likelihood", "toxic_log_likelihood"
    ):
        assert actual == pytest.approx(
            log_probabilities(
                terms, extract_bigrams(pa.array([texts[doc_id]]))[0]
            ).mean(axis=0)
        )


def test_model_above_broadcast_threshold_gives_same_scores(
    spark, model, monkeypatch, capsys
):
    rows = [
        *make_edge_case_rows(),
        *[
            (n, make_text_containing(n, "zorkle mud head " * (n % 3)))
            for n in range(100, 130)
        ],
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    broadcast_rows = collect_tuples(score_toxicity(docs_df, model))
    monkeypatch.setattr(kneser_ney, "BROADCAST_TERMS", 0)
    joined_df = score_toxicity(docs_df, model)
    assert "lane" in get_query_plan(joined_df, capsys) and Counter(
        collect_tuples(joined_df)
    ) == Counter(broadcast_rows)
    assert collect_tuples(score_toxicity(make_documents_df(spark, []), model)) == []


def test_model_above_broadcast_threshold_has_same_calibration(
    spark, model, monkeypatch
):
    monkeypatch.setattr(kneser_ney, "BROADCAST_TERMS", 0)
    assert fitted_model(spark)[1:] == pytest.approx(model[1:])


def get_bigram_key(phrase):
    return int(extract_bigrams(pa.array([phrase]))[0][1])


@pytest.fixture(scope="module")
def many_contexts(spark):
    # Synthetic toxic phrases: one follows thousands of distinct words, the other appears only in duplicates of one text.
    words = list(map("".join, product("qrstuvwxyz", repeat=4)))
    rows = [
        (f"{word} mud head", toxic)
        for toxic, n in ((1, 5000), (0, 300))
        for word in words[:n]
    ] * 2
    rows += [("you bog nose", 1)] * 1000 + [
        (random_text(n, 100), 0) for n in range(250)
    ]
    return spark.createDataFrame(rows, "text string, toxic int").repartition(3)


def test_bigram_with_many_contexts_in_both_classes_is_not_pruned(many_contexts):
    keys = {key for key, *_ in collect_tuples(fit_language_models(many_contexts).terms)}
    assert get_bigram_key("mud head") in keys and get_bigram_key("bog nose") not in keys


def test_continuations_count_distinct_preceding_words_per_class(spark, many_contexts):
    bigrams_df = spark.createDataFrame(
        [(get_bigram_key(text), text) for text in ("mud head", "bog nose")],
        ["key", "phrase"],
    )
    continuation_counts = collect_tuples(
        kneser_ney._with_continuations(bigrams_df, many_contexts),
        "phrase",
        "ordinary_after",
        "toxic_after",
    )
    assert sorted(continuation_counts) == [("bog nose", 0, 1), ("mud head", 300, 5000)]


def test_bigrams_include_boundary_tokens_for_each_text():
    bigrams, offsets = extract_bigrams(pa.array(["A b", "", "a, B!"]))
    assert (
        offsets.tolist() == [0, 3, 4, 7]
        and bigrams[3] == 0
        and bigrams[:3].tolist() == bigrams[4:].tolist()
    )


@pytest.mark.parametrize(
    "known",
    [
        [],
        [(5, 1)],
        [(5, 1), (5, 0), (None, 1), (8, None), (1, 0), (-(2**63), 0), (77, 1)],
    ],
)
def test_handles_edge_case_rows_and_labels(spark, known):
    docs_df = with_conflicting_columns(make_documents_df(spark, make_edge_case_rows()))
    scored_rows = collect_tuples(
        score_toxicity(docs_df, fit_toxicity(docs_df, make_labels_df(spark, known))),
        "doc_id",
        "score",
    )
    assert Counter(doc_id for doc_id, _ in scored_rows) == Counter(
        row[0] for row in make_edge_case_rows()
    )
    assert all(0 <= score <= 1 for _, score in scored_rows)
    assert len({score for doc_id, score in scored_rows if doc_id in (1, 2, 3, 9)}) == 1


def test_handles_empty_input(spark, model):
    assert collect_tuples(score_toxicity(make_documents_df(spark, []), model)) == []


@pytest.mark.parametrize(("tables", "least_f1"), [("sf0.01", 0.8), ("sf0.1", 0.95)])
def test_held_out_f1_score(spark, tables, least_f1):
    labels = {
        row["doc_id"]: row["toxic"]
        for row in read_stored_rows(get_test_data_dir(tables), "labels")
    }
    predictions = collect_tuples(
        toxicity_scores(spark, get_test_data_dir(tables)).filter("held_out"),
        "doc_id",
        "predicted",
    )
    confusion_matrix = Counter(
        (labels[doc_id], predicted)
        for doc_id, predicted in predictions
        if doc_id in labels
    )
    assert (
        2
        * confusion_matrix[1, 1]
        / (2 * confusion_matrix[1, 1] + confusion_matrix[1, 0] + confusion_matrix[0, 1])
        >= least_f1
    ), confusion_matrix
