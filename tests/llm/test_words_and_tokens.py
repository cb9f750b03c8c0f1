from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, normalizers

from scoreatlas.kernels.arrays import from_binary, iter_bounded_slices
from scoreatlas.llm import tokens
from scoreatlas.llm.words import find_words, build_lowercase_shingles
from tests.llm.corpus import (
    reference_token_ids,
    plain_tokenizer,
    random_text,
    reference_shingles,
    words_of,
)

FRAGMENTS = [
    *" \n\t\r\x0b\x0c\x1c\x85\xa0  　.,'aAséÉΣ́1中😀\x00!",
    "  ",
    "'ll",
    "<|endoftext|>",
    "longer-word",
]
FRAGMENTS += "#$%&)*:;?×”ªя"
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join),
    min_size=1,
    max_size=5,
)


@settings(deadline=None)
@given(TEXTS)
def test_find_words_splits_on_ascii_whitespace(texts):
    data, offsets = from_binary(pa.array(["skipped", *texts])[1:])
    words = find_words(data, offsets)
    actual = [
        data[start:end].tobytes().decode()
        for start, end in zip(words.starts, words.ends)
    ]
    assert [actual[start:stop] for start, stop in pairwise(words.offsets)] == list(
        map(words_of, texts)
    )


@settings(deadline=None)
@given(TEXTS, st.integers(1, 5))
def test_hashed_shingles_preserve_intersection_sizes(texts, width):
    shingles = build_lowercase_shingles(pa.array(texts), width)
    hashed_sets = [
        set(shingles.hashes[start:stop]) for start, stop in pairwise(shingles.offsets)
    ]
    reference_sets = [reference_shingles(text, width) for text in texts]
    assert [len(a & b) for a in hashed_sets for b in hashed_sets] == [
        len(a & b) for a in reference_sets for b in reference_sets
    ]


def test_slices_are_bounded_but_never_empty():
    slices = iter_bounded_slices(
        [0, 4, 8, 30, 30, 30, 30, 31], most_size=10, most_rows=3
    )
    assert [(row_slice.start, row_slice.stop) for row_slice in slices] == [
        (0, 2),
        (2, 3),
        (3, 6),
        (6, 7),
    ]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def vocabulary(request):
    return request.param, tokens.Encoder(plain_tokenizer(request.param).to_str())


@settings(max_examples=500, deadline=None)
@given(TEXTS)
def test_per_word_encoding_matches_full_text_encoding(vocabulary, texts):
    name, encoder = vocabulary
    ids, offsets = encoder.encode(pa.array(texts), 7)
    assert encoder.by_word
    assert [ids[start:stop].tolist() for start, stop in pairwise(offsets)] == [
        reference_token_ids(text, name, 7) for text in texts
    ]


def test_word_cache_eviction_does_not_change_token_ids(vocabulary, monkeypatch):
    name, encoder = vocabulary
    monkeypatch.setattr(tokens, "_POOL_IDS", 10)
    for text in (random_text(1, 50), random_text(2, 50), random_text(1, 50)):
        assert encoder.encode(pa.array([text]), 0)[0].tolist() == reference_token_ids(
            text, name, 0
        )


def test_falls_back_to_full_text_encoding_when_tokenizer_merges_across_spaces():
    tokenizer = Tokenizer(
        models.BPE(
            {"_": 0, "a": 1, " ": 2, "a ": 3, "a a": 4}, [("a", " "), ("a ", "a")]
        )
    )
    tokenizer.normalizer = normalizers.Prepend("_")
    assert tokens.Encoder(tokenizer.to_str()).encode(pa.array(["aa a", ""]), 9)[
        0
    ].tolist() == [0, 1, 4, 9, 9]
