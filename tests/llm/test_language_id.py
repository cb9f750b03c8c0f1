import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from scoreatlas.llm.language_id import fit_languages, identify_languages, count_ngrams
from scoreatlas.llm.queries import document_languages
from tests.llm.corpus import (
    make_documents_df,
    get_test_data_dir,
    make_edge_case_rows,
    random_text,
    collect_tuples,
    with_conflicting_columns,
)
from tests.support.compare import read_stored_rows

# Synthetic languages. The last one uses two alphabets.
ALPHABETS = [("aa", "abcdefg"), ("bb", "efghijk"), ("cc", "абвгдеж"), ("cc", "stuvwxy")]
TRAINING_ROWS = [
    (100 * i + n, random_text(n, 80, letters), lang)
    for i, (lang, letters) in enumerate(ALPHABETS)
    for n in range(40)
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_languages(make_documents_df(spark, TRAINING_ROWS), sample_size=30)


@pytest.mark.parametrize("texts", [["Abab, cd é", "", "a", "12", "b a"], [""], ["a"]])
def test_ngrams_do_not_cross_word_or_text_boundaries(texts):
    actual = count_ngrams(pa.array(texts))
    for text, (start, stop) in zip(texts, pairwise(actual.offsets), strict=True):
        words = [f" {word} " for word in re.findall(r"[^\W\d]+", text.lower())]
        ngrams = Counter(
            word[i : i + n]
            for word in words
            for n in (1, 2, 3)
            for i in range(len(word) - n + 1)
        )
        del ngrams[" "]
        assert sorted(actual.values[start:stop]) == sorted(ngrams.values())


def test_identifies_known_alphabets_and_rejects_unseen_alphabet(spark, model):
    rows = [
        (i, random_text("new", 200, letters))
        for i, (_, letters) in enumerate([*ALPHABETS, (None, "αβγδε")])
    ]
    rows.append(
        (
            5,
            random_text(1, 50, ALPHABETS[0][1])
            + " "
            + random_text(2, 5000, ALPHABETS[2][1]),
        )
    )
    predictions = sorted(
        collect_tuples(identify_languages(make_documents_df(spark, rows), model))
    )
    assert [(lang, rejected) for _, lang, _, rejected in predictions[:4]] == [
        (lang, False) for lang, _ in ALPHABETS
    ]
    assert predictions[4][1] != "und" and predictions[4][2] < 0.1 and predictions[4][3]
    assert predictions[5][1] == "cc" and model.languages.count("cc") > 1


def test_model_is_independent_of_partitioning(spark, model):
    refitted_model = fit_languages(
        make_documents_df(spark, TRAINING_ROWS[::-1], partitions=5), sample_size=30
    )
    assert refitted_model.languages == model.languages and np.allclose(
        refitted_model.centroids, model.centroids
    )


def test_rows_without_letters_do_not_reduce_language_sample(spark):
    def fit_with_letterless_rows(lang):
        letterless_rows = [
            (1000 + n, (None, "", "12 !")[n % 3], lang) for n in range(20_000)
        ]
        return fit_languages(
            make_documents_df(spark, TRAINING_ROWS + letterless_rows), sample_size=30
        )

    same_lang_model = fit_with_letterless_rows("aa")
    other_lang_model = fit_with_letterless_rows("zz")
    assert (
        "aa" in same_lang_model.languages
        and same_lang_model.languages == other_lang_model.languages
    )
    assert np.allclose(same_lang_model.centroids, other_lang_model.centroids)


def test_duplicate_rows_do_not_empty_language_sample(spark):
    duplicate_rows = [(1000, "abc def", "aa")] * 20_000
    assert (
        "aa"
        in fit_languages(
            make_documents_df(spark, TRAINING_ROWS + duplicate_rows), sample_size=30
        ).languages
    )


def test_handles_edge_case_rows(spark):
    docs_df = with_conflicting_columns(make_documents_df(spark, make_edge_case_rows()))
    predictions = collect_tuples(identify_languages(docs_df, fit_languages(docs_df)))
    assert Counter(row[0] for row in predictions) == Counter(
        row[0] for row in make_edge_case_rows()
    )
    assert {row for row in predictions if row[1] == "und"} == {
        (doc_id, "und", 0, True) for doc_id in (1, 2, 3, 9, None)
    }
    assert all(
        row[1] in ("en", "fr", "und") and 0 <= row[2] <= 1 for row in predictions
    )


def test_handles_empty_training_set_and_empty_input(spark, model):
    empty_model = fit_languages(make_documents_df(spark, []))
    assert collect_tuples(
        identify_languages(make_documents_df(spark, [(1, "abc")]), empty_model)
    ) == [(1, "und", 0, True)]
    assert collect_tuples(identify_languages(make_documents_df(spark, []), model)) == []


def test_held_out_accuracy(spark):
    labels = {
        row["doc_id"]: row["lang"]
        for row in read_stored_rows(get_test_data_dir(), "documents")
    }
    predictions = collect_tuples(
        document_languages(spark, get_test_data_dir()).filter("held_out"),
        "doc_id",
        "lang_pred",
    )
    assert (
        len(predictions) > 300
        and np.mean([labels[doc_id] == lang for doc_id, lang in predictions]) > 0.98
    )
