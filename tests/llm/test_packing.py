from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scoreatlas.llm.pack_plan import (
    fit_combinations,
    assign_pack_positions,
    nonnegative_least_squares,
    plan_packs,
)
from scoreatlas.llm.packing import assemble_sequences, pack_documents
from scoreatlas.llm.tokens import get_tokenizer_path
from scoreatlas.storage.scratch import stage
from tests.llm.corpus import (
    make_documents_df,
    reference_token_ids,
    make_edge_case_rows,
    random_text,
    unpack_token_ids,
    with_conflicting_columns,
)
from tests.support.compare import group_rows, collect_rows

VOCABULARY = "word_bpe_49k.json"


def sequence_lengths(chunks, max_length):
    sequences = group_rows(
        sorted(chunks, key=lambda chunk: (chunk["sequence_id"], chunk["offset"])),
        "sequence_id",
    )
    assert list(sequences) == [(sequence_id,) for sequence_id in range(len(sequences))]
    lengths = []
    for sequence_chunks in sequences.values():
        *offsets, length = accumulate(
            (chunk["length"] for chunk in sequence_chunks), initial=0
        )
        assert (
            offsets == [chunk["offset"] for chunk in sequence_chunks]
            and length <= max_length
        )
        lengths.append(length)
    return lengths


def assert_every_id_is_packed_once(chunks, rows):
    encoded = [
        (doc_id, reference_token_ids(text, VOCABULARY, 1)) for doc_id, text, *_ in rows
    ]
    assert all(len(chunk["ids"]) == 4 * chunk["length"] > 0 for chunk in chunks)
    packed = Counter(
        (chunk["doc_id"], chunk["doc_tokens"], *token)
        for chunk in chunks
        for token in enumerate(unpack_token_ids(chunk["ids"]), chunk["start"])
    )
    assert packed == Counter(
        (doc_id, len(ids), *token)
        for doc_id, ids in encoded
        for token in enumerate(ids)
    )


@pytest.mark.parametrize("seed", range(5))
def test_least_squares_satisfies_kkt_conditions(seed):
    rng = np.random.default_rng(seed)
    matrix = rng.random((12, 30))
    target = rng.normal(1, 1, 12)
    solution = nonnegative_least_squares(matrix, target)
    gradient = (matrix @ solution - target) @ matrix
    assert (
        solution.min() >= 0
        and gradient.min() > -1e-7
        and np.abs(gradient[solution > 0]).max() < 1e-7
    )


def test_least_squares_finds_combinations_missed_by_best_fit():
    histogram = {4: 1000, 3: 2000}
    assert fit_combinations(np.bincount([4] * 1000 + [3] * 2000, minlength=11), 3) == [
        ((4, 3, 3), 1000)
    ]
    assert sum(pack.repeats for pack in plan_packs(histogram, 10, 3)) == 1000
    assert sum(pack.repeats for pack in plan_packs(histogram, 10, 1)) > 1100


@settings(deadline=None)
@given(
    st.sampled_from([7, 64, 300]),
    st.dictionaries(st.integers(0, 299), st.integers(1, 10**9), max_size=25),
)
def test_plan_assigns_one_position_per_chunk(max_length, counts):
    histogram = {length % max_length + 1: n for length, n in counts.items()}
    packs = plan_packs(histogram, max_length, 3)
    assigned_counts = Counter()
    assert all(
        0 <= pack.room == max_length - sum(length * n for length, n in pack.runs)
        for pack in packs
    )
    for slot in assign_pack_positions(packs, max_length, most_room=3):
        assert slot.first_rank == assigned_counts[slot.length]
        assigned_counts[slot.length] += slot.n_pieces
    assert assigned_counts == Counter(histogram)


def test_edge_case_rows_round_trip_through_padded_sequences(spark):
    rows = [
        *make_edge_case_rows(),
        *[(100 + n, random_text(n, n % 70)) for n in range(150)],
        (50, "a " * 255),
        (51, "a " * 256),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    packed_df = stage(
        pack_documents(
            docs_df, get_tokenizer_path(VOCABULARY), 1, window=256, max_padding=1
        )
    )
    chunks = collect_rows(packed_df)
    assert_every_id_is_packed_once(chunks, rows)
    assert all(chunk["start"] % 256 == 0 for chunk in chunks)
    lengths = sequence_lengths(chunks, 256)
    chunks_by_sequence = group_rows(
        sorted(chunks, key=lambda chunk: chunk["offset"]), "sequence_id"
    )
    for sequence in collect_rows(assemble_sequences(packed_df, pad_id=9, window=256)):
        n = lengths[sequence["sequence_id"]]
        ids = unpack_token_ids(
            b"".join(
                chunk["ids"] for chunk in chunks_by_sequence[sequence["sequence_id"],]
            )
        )
        assert unpack_token_ids(sequence["ids"]) == ids + [9] * (
            0 if n.bit_count() == 1 else 256 - n
        )


def test_chunks_that_fit_no_combination_are_split_instead_of_padded(spark):
    rows = [(n, "a " * 1099) for n in range(40)]
    chunks = collect_rows(
        pack_documents(
            make_documents_df(spark, rows), get_tokenizer_path(VOCABULARY), 1
        )
    )
    assert_every_id_is_packed_once(chunks, rows)
    assert sequence_lengths(chunks, 2048) == [2048] * 21 + [992]


def test_sequence_with_power_of_two_length_is_not_padded(spark):
    packed_df = pack_documents(
        make_documents_df(spark, [(1, "a a a")]), get_tokenizer_path(VOCABULARY), 1
    )
    assert (
        len(unpack_token_ids(assemble_sequences(packed_df, pad_id=0).first().ids)) == 4
    )
