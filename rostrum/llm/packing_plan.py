"""Plan sequence bin packing by linear grouping (Fernandez de la Vega and Lueker, 1981).

The plan is built from a histogram of chunk lengths and stores identically packed sequences as a
single run. Its size and cost therefore depend on the capacity, not on the corpus size.
"""

from bisect import bisect_left, insort
from collections import Counter, deque
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

N_GROUPS = 384
# Maps each small-chunk threshold, as a fraction of capacity, to a divisor for the group count:
# the more large chunks fit in one sequence, the more each group costs to optimise.
SMALL_SHARES = {1 / 3: 1, 1 / 4: 1, 1 / 16: 4}

# The solver stops once the sequence count is provably within this relative optimality gap. Every
# intermediate solution is feasible, so a stalled solve can also safely stop at the pivot limit.
_TOLERANCE = 2e-4
_MAX_PIVOTS_PER_SIZE = 50


class Run(NamedTuple):
    """``count`` identical sequences with ``free`` capacity and ``(length, copies)`` in ``pieces``."""

    free: int
    count: int
    pieces: tuple[tuple[int, int], ...] = ()

    def add(self, length: int, copies: int, count: int) -> "Run":
        """Return a run of ``count`` of these sequences, each with ``copies`` more chunks."""
        return Run(self.free - length * copies, count, (*self.pieces, (length, copies)))


class Slot(NamedTuple):
    """Placement of the chunks of one length with ranks in ``[first_rank, end_rank)``. Each sequence
    from ``first_sequence`` onwards receives ``copies`` chunks, starting at ``first_offset``.
    """

    length: int
    first_rank: int
    end_rank: int
    copies: int
    first_sequence: int
    first_offset: int


def plan_slots(
    counts: Mapping[int, int], capacity: int, n_groups: int = N_GROUPS
) -> list[Slot]:
    """Plan the placement of ``counts[length]`` chunks of each length.

    Large chunks are split into ``n_groups`` equally sized groups and rounded up to their group's
    maximum length. The cutting-stock problem is solved for these few sizes, then the actual
    lengths replace the rounded ones. Small chunks, and those left over from rounding the solution
    down to whole sequences, are packed by best-fit decreasing. One plan is built per threshold in
    ``SMALL_SHARES``, and the one with the fewest sequences is returned.
    """
    if not all(length is not None and 0 < length <= capacity for length in counts):
        raise ValueError(f"Lengths must lie between 1 and {capacity}")
    plans = (
        _plan_runs(counts, capacity, -(-n_groups // divisor), fraction)
        for fraction, divisor in SMALL_SHARES.items()
    )
    return list(
        _runs_to_slots(min(plans, key=lambda runs: sum(run.count for run in runs)))
    )


def _plan_runs(
    counts: Mapping[int, int], capacity: int, n_groups: int, small_fraction: float
) -> list[Run]:
    large_counts = {
        size: n
        for size, n in counts.items()
        if capacity * small_fraction < size < capacity
    }
    groups = _group_linearly(large_counts, n_groups)
    demand = {size: sum(n for _, n in members) for size, members in groups.items()}

    runs = []
    for pattern, count in _solve_cutting_stock(demand, capacity):
        pattern_runs = [Run(capacity, count)]
        for size in pattern:
            pattern_runs = [
                subrun
                for run in pattern_runs
                for subrun in _assign_actual_lengths(run, groups[size])
            ]
        runs += pattern_runs

    remaining = Counter(
        {size: n for size, n in counts.items() if size not in large_counts}
    )
    for members in groups.values():
        for length, n in members:
            remaining[length] += n
    return _best_fit_decreasing(runs, remaining, capacity)


def _group_linearly(
    counts: Mapping[int, int], n_groups: int
) -> dict[int, deque[tuple[int, int]]]:
    """Map each rounded size to its actual ``(length, count)`` pairs, longest first."""
    group_size = -(-sum(counts.values()) // n_groups)
    groups, free = {}, 0
    for length, n in sorted(counts.items(), reverse=True):
        while n:
            if not free:
                members = groups.setdefault(length, deque())
                free = group_size
            n_assigned = min(n, free)
            members.append((length, n_assigned))
            n, free = n - n_assigned, free - n_assigned
    return groups


def _solve_cutting_stock(
    demand: Mapping[int, int], capacity: int
) -> list[tuple[list[int], int]]:
    """Return packing patterns and their counts, minimising the sequences needed to cover demand.

    Solves the cutting-stock linear programme by the simplex method with column generation, then
    rounds the solution down.
    """
    if not demand:
        return []
    sizes = np.array(list(demand))
    # Equal demands make the programme degenerate; a small perturbation prevents stalling.
    perturbed_demand = np.array(list(demand.values())) * (
        1 + 1e-7 * np.sqrt(np.arange(len(sizes)) + 1)
    )
    basis = np.diag(capacity // sizes)
    basis_inv = np.diag(1 / (capacity // sizes))
    solution = basis_inv @ perturbed_demand
    lower_bound = sizes @ perturbed_demand / capacity
    for _ in range(_MAX_PIVOTS_PER_SIZE * len(sizes)):
        dual_prices = basis_inv.sum(axis=0)
        column = _solve_knapsack(sizes, dual_prices, capacity)
        lower_bound = max(lower_bound, solution.sum() / (dual_prices @ column))
        if solution.sum() <= lower_bound * (1 + _TOLERANCE):
            break
        direction = basis_inv[:, column > 0] @ column[column > 0]
        ratios = np.divide(
            solution, direction, np.full(len(solution), np.inf), where=direction > 1e-9
        )
        leaving = ratios.argmin()
        pivot_row = basis_inv[leaving] / direction[leaving]
        nonzero_rows = np.flatnonzero(np.abs(direction) > 1e-12)
        basis_inv[nonzero_rows] -= np.outer(direction[nonzero_rows], pivot_row)
        solution = np.maximum(solution - direction * ratios[leaving], 0)
        basis_inv[leaving], solution[leaving], basis[leaving] = (
            pivot_row,
            ratios[leaving],
            column,
        )
    integer_solution = zip(basis, (solution + 1e-4).astype(np.int64).tolist())
    return [
        (np.repeat(sizes, copies).tolist(), count)
        for copies, count in integer_solution
        if count
    ]


def _solve_knapsack(sizes: np.ndarray, values: np.ndarray, capacity: int) -> np.ndarray:
    """Solve the unbounded knapsack problem for one sequence and return the count of each size."""
    step = int(sizes.min())
    # ``dp[capacity + free]`` is the best value for ``free`` tokens; lower indices are infeasible.
    dp = np.r_[np.full(capacity, -np.inf), np.zeros(capacity + step)]
    remainders = capacity + np.arange(step)[:, None] - sizes
    for free in range(step, capacity + 1, step):
        candidate_values = dp[remainders + free] + values
        dp[capacity + free : capacity + free + step] = candidate_values.max(
            axis=1, initial=0
        )
    copies = np.zeros(len(sizes), np.int64)
    free = capacity
    while dp[capacity + free] > 0:
        best_index = (dp[capacity + free - sizes] + values).argmax()
        copies[best_index] += 1
        free -= sizes[best_index]
    return copies


def _assign_actual_lengths(run: Run, members: deque[tuple[int, int]]) -> Iterator[Run]:
    """Move one chunk from ``members`` into each sequence of the run, until the group is empty."""
    remaining = run.count
    while remaining and members:
        length, n = members.popleft()
        if n > remaining:
            members.appendleft((length, n - remaining))
        yield run.add(length, 1, min(n, remaining))
        remaining -= min(n, remaining)
    if remaining:
        yield run._replace(count=remaining)


def _best_fit_decreasing(
    runs: list[Run], counts: Mapping[int, int], capacity: int
) -> list[Run]:
    """Assign each chunk, longest first, to the fullest sequence with enough free capacity."""
    runs = sorted([*runs, Run(capacity, sum(counts.values()))])
    for length, n in sorted(counts.items(), reverse=True):
        while n:
            run = runs.pop(bisect_left(runs, length, key=lambda run: run.free))
            copies = min(run.free // length, n)
            count = min(run.count, n // copies)
            insort(runs, run.add(length, copies, count))
            if count < run.count:
                insort(runs, run._replace(count=run.count - count))
            n -= copies * count
    return [run for run in runs if run.pieces]


def _runs_to_slots(runs: list[Run]) -> Iterator[Slot]:
    next_rank, sequence_id = Counter(), 0
    for run in runs:
        offset = 0
        for length, copies in run.pieces:
            end_rank = next_rank[length] + copies * run.count
            yield Slot(length, next_rank[length], end_rank, copies, sequence_id, offset)
            next_rank[length], offset = end_rank, offset + copies * length
        sequence_id += run.count
