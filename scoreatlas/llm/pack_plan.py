"""Histogram-based planning for sequence packing (based on Krell et al., 2021).

Planning uses only the length histogram, so its cost depends on the window size rather than the corpus size.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

# Maximum number of size classes (bins of adjacent lengths) used to enumerate combinations.
N_CLASSES = 256


class Pack(NamedTuple):
    """A layout shared by ``repeats`` sequences, with ``runs`` of (length, piece count) and ``room`` unused tokens."""

    room: int
    runs: tuple[tuple[int, int], ...]
    repeats: int


class Slot(NamedTuple):
    """Placement of ``n_pieces`` equal-length pieces: ``per_pack`` contiguous pieces per window, from ``position``."""

    length: int
    first_rank: int
    n_pieces: int
    per_pack: int
    position: int


def combinations(total: int, depth: int, max_value: int) -> Iterator[tuple[int, ...]]:
    """Yield all non-increasing tuples of ``depth`` integers from 0 to ``max_value`` that sum to ``total``."""
    if depth == 1:
        yield (total,)
        return
    for first in range(-(-total // depth), min(total, max_value) + 1):
        for rest in combinations(total - first, depth - 1, first):
            yield first, *rest


def nonnegative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Minimize ``||matrix @ x - target||`` subject to x >= 0 using the Lawson-Hanson active-set method.

    The solution is sparse, so rounding it introduces little error.
    """
    solution = np.zeros(matrix.shape[1])
    passive_set = np.empty(0, np.int64)
    tolerance = 1e-9 * np.abs(target @ matrix).max()
    for _ in range(4 * len(matrix)):
        neg_gradient = (
            target - matrix[:, passive_set] @ solution[passive_set]
        ) @ matrix
        neg_gradient[passive_set] = 0
        if neg_gradient.max() <= tolerance:
            break
        passive_set = np.append(passive_set, neg_gradient.argmax())
        while True:
            columns = matrix[:, passive_set]
            current = solution[passive_set]
            try:
                candidate = np.linalg.solve(columns.T @ columns, target @ columns)
            except np.linalg.LinAlgError:
                # The new column is linearly dependent on the others, so its apparent gain was rounding error.
                return solution
            if (candidate >= 0).all():
                solution[passive_set] = candidate
                break
            # Step towards the candidate until a variable reaches zero, then remove it from the passive set.
            step_sizes = np.divide(
                current,
                current - candidate,
                out=np.full(len(current), np.inf),
                where=candidate < 0,
            )
            solution[passive_set] = np.maximum(
                current + step_sizes.min() * (candidate - current), 0
            )
            solution[passive_set[step_sizes.argmin()]] = 0
            passive_set = np.delete(passive_set, step_sizes.argmin())
    return solution


def fit_combinations(
    demand: np.ndarray, depth: int
) -> list[tuple[tuple[int, ...], int]]:
    """Fit repeat counts for the size class combinations that fill the window.

    ``demand[c]`` is the number of pieces in class ``c``.
    """
    classes = np.arange(len(demand))
    candidates = np.array(list(combinations(classes[-1], depth, classes[-1])))
    # Weight residuals by length, since short leftover pieces are easy to place later.
    packing_matrix = np.zeros((len(demand), len(candidates)))
    np.add.at(
        packing_matrix, (candidates, np.arange(len(candidates))[:, None]), candidates
    )
    repeats = np.rint(
        nonnegative_least_squares(packing_matrix, demand * classes.astype(float))
    )
    return [
        (tuple(filter(None, candidates[index].tolist())), int(repeats[index]))
        for index in np.flatnonzero(repeats)
    ]


def _build_fitted_packs(remaining: Counter, window: int, depth: int) -> list[Pack]:
    """Fill the fitted combinations with available piece lengths, decrementing ``remaining`` in place."""
    class_width = -(-window // N_CLASSES)
    class_lengths = [
        range(size * class_width, (size - 1) * class_width, -1)
        for size in range(window // class_width + 1)
    ]
    demand = np.array(
        [sum(remaining[length] for length in lengths) for lengths in class_lengths]
    )
    packs = []
    for classes, repeats in fit_combinations(demand, depth):
        while repeats:
            selected = Counter()
            for size in classes:
                selected[
                    next(
                        (
                            length
                            for length in class_lengths[size]
                            if remaining[length] > selected[length]
                        ),
                        0,
                    )
                ] += 1
            if 0 in selected:
                break
            n_sequences = min(
                repeats, *(remaining[length] // n for length, n in selected.items())
            )
            remaining.subtract(
                {length: n * n_sequences for length, n in selected.items()}
            )
            packs.append(
                Pack(
                    window - sum(selected.elements()),
                    tuple(selected.items()),
                    n_sequences,
                )
            )
            repeats -= n_sequences
    return packs


def _add_residuals(packs: list[Pack], remaining: Counter, window: int) -> list[Pack]:
    """Pack the remaining pieces using best-fit decreasing, processing equal-length pieces in bulk."""
    packs = sorted(packs)
    for length, count in sorted(remaining.items(), reverse=True):
        while count:
            best_fit_index = bisect_left(packs, (length,))
            pack = (
                packs.pop(best_fit_index)
                if best_fit_index < len(packs)
                else Pack(window, (), count)
            )
            per_pack = min(pack.room // length, count)
            n_sequences = min(pack.repeats, count // per_pack)
            insort(
                packs,
                Pack(
                    pack.room - per_pack * length,
                    (*pack.runs, (length, per_pack)),
                    n_sequences,
                ),
            )
            if pack.runs and n_sequences < pack.repeats:
                insort(packs, pack._replace(repeats=pack.repeats - n_sequences))
            count -= per_pack * n_sequences
    return packs


def plan_packs(histogram: Mapping[int, int], window: int, depth: int) -> list[Pack]:
    """Return packs that contain exactly the pieces in the length histogram."""
    remaining = Counter(histogram)
    return _add_residuals(
        _build_fitted_packs(remaining, window, depth), remaining, window
    )


def assign_pack_positions(
    packs: list[Pack], window: int, most_room: float
) -> list[Slot]:
    """Assign each pack a position in the token stream and return the resulting slots.

    Pieces from packs with more than ``most_room`` unused tokens are concatenated at the end without padding.
    """
    slots, placed_counts, position = [], Counter(), 0
    for pack in sorted(packs):
        start = position
        is_padded = pack.room <= most_room
        for length, per_pack in pack.runs:
            n_pieces = per_pack * pack.repeats
            slots.append(
                Slot(
                    length,
                    placed_counts[length],
                    n_pieces,
                    per_pack if is_padded else n_pieces,
                    position,
                )
            )
            placed_counts[length] += n_pieces
            position += length * slots[-1].per_pack
        if is_padded:
            position = start + window * pack.repeats
    return slots
