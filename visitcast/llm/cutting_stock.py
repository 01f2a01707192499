"""Solve the cutting-stock problem for a histogram of sizes by column generation (Gilmore and Gomory, 1961).

A pattern specifies how many items of each size share a bin. The linear program (LP) chooses how often to use
each pattern to meet demand with the fewest bins. The size of the LP depends only on the bin capacity, not on
the number of items.
"""

import logging
from typing import NamedTuple

import numpy as np

log = logging.getLogger(__name__)

MAX_PRICINGS = 1_000
_EPSILON = 1e-9


class CuttingPlan(NamedTuple):
    """A packing in which ``copies[p]`` bins each hold ``patterns[p, i]`` items of size ``sizes[i]``.

    Any feasible packing needs at least ``lower_bound`` bins.
    """

    sizes: np.ndarray
    patterns: np.ndarray
    copies: np.ndarray
    lower_bound: float


def plan_cuts(
    demand_by_size: dict[int, int], capacity: int, tolerance: float = 5e-4
) -> CuttingPlan:
    """Compute a cutting plan that meets the demand exactly.

    The LP relaxation is solved to within a relative ``tolerance`` or half a bin of its optimum, then rounded down.
    The residual demand, less than one bin per pattern, is packed greedily, largest items first.
    """
    sizes = np.array(sorted(demand_by_size), np.int64)
    demand = np.array([demand_by_size[size] for size in sizes], np.int64)
    if not len(sizes):
        return CuttingPlan(sizes, np.zeros((0, 0), np.int64), demand, 0.0)

    patterns, bin_counts, lower_bound = _solve_relaxation(
        sizes, demand, capacity, tolerance
    )
    plan = []
    for pattern, bin_count in zip(patterns, bin_counts, strict=True):
        if copies := min(int(bin_count + 1e-6), _max_copies(pattern, demand)):
            plan.append((pattern, copies))
            demand -= copies * pattern
    while demand.any():
        pattern = _greedy_pattern(sizes, demand, capacity)
        plan.append((pattern, copies := _max_copies(pattern, demand)))
        demand -= copies * pattern
    return CuttingPlan(sizes, *map(np.array, zip(*plan, strict=True)), lower_bound)


def _solve_relaxation(
    sizes: np.ndarray, demand: np.ndarray, capacity: int, tolerance: float
) -> tuple[np.ndarray, np.ndarray, float]:
    """Solve the LP by revised simplex; return the basis patterns, their fractional bin counts and a lower bound."""
    basis, basis_inv, bin_counts = _greedy_basis(sizes, demand, capacity)
    lower_bound = sizes @ demand.astype(float) / capacity
    for _ in range(MAX_PRICINGS):
        dual_prices = basis_inv.sum(axis=0)
        candidates = _solve_pricing_knapsack(sizes, dual_prices, capacity)
        # Any prices are dual feasible once scaled so that no pattern's value exceeds one bin (Farley, 1990).
        lower_bound = max(
            lower_bound, dual_prices @ demand / (candidates @ dual_prices).max()
        )
        if bin_counts.sum() - lower_bound <= max(tolerance * lower_bound, 0.5):
            break
        for _ in sizes:
            candidate_values = candidates @ basis_inv.sum(axis=0)
            if candidate_values.max() <= 1 + _EPSILON:
                break
            _pivot(basis, basis_inv, bin_counts, candidates[candidate_values.argmax()])
    else:
        log.warning(
            "Packing stopped at %.0f bins; the optimum is %.0f or more.",
            bin_counts.sum(),
            lower_bound,
        )
    return basis, bin_counts, float(lower_bound)


def _greedy_basis(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return an initial basis, its inverse and its bin counts.

    Starts from one item per bin and pivots in greedy patterns, each exhausting the demand for one more size.
    """
    basis = np.eye(len(sizes), dtype=np.int64)
    basis_inv = np.eye(len(sizes))
    bin_counts = demand.astype(float)
    has_demand = np.ones(len(sizes), bool)
    for _ in sizes:
        has_demand[
            _pivot(
                basis,
                basis_inv,
                bin_counts,
                _greedy_pattern(sizes, has_demand * capacity, capacity),
            )
        ] = False
    return basis, basis_inv, bin_counts


def _solve_pricing_knapsack(
    sizes: np.ndarray, dual_prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Find the highest-value pattern containing each size, solving an unbounded knapsack by dynamic programming."""
    best_values = np.zeros(capacity + 1)
    best_patterns = np.zeros((capacity + 1, len(sizes)))
    for subcapacity, n_feasible in enumerate(
        np.searchsorted(sizes, np.arange(capacity + 1), "right")
    ):
        values = (
            dual_prices[:n_feasible] + best_values[subcapacity - sizes[:n_feasible]]
        )
        if n_feasible and values[best := values.argmax()] > 0:
            best_values[subcapacity], best_patterns[subcapacity] = (
                values[best],
                best_patterns[subcapacity - sizes[best]],
            )
            best_patterns[subcapacity, best] += 1
    return best_patterns[capacity - sizes] + np.eye(len(sizes))


def _pivot(
    basis: np.ndarray,
    basis_inv: np.ndarray,
    bin_counts: np.ndarray,
    entering: np.ndarray,
) -> int:
    """Pivot the entering pattern into the basis in place and return the index of the leaving pattern."""
    nonzero = np.flatnonzero(entering)
    direction = basis_inv[:, nonzero] @ entering[nonzero]
    leaving_candidates = np.flatnonzero(direction > 1e-7)
    leaving = leaving_candidates[
        np.argmin(
            (bin_counts[leaving_candidates] + _EPSILON) / direction[leaving_candidates]
        )
    ]
    step = bin_counts[leaving] / direction[leaving]
    pivot_row = basis_inv[leaving] / direction[leaving]
    affected_rows = np.flatnonzero(np.abs(direction) > 1e-12)
    bin_counts[affected_rows] = np.maximum(
        bin_counts[affected_rows] - step * direction[affected_rows], 0
    )
    basis_inv[affected_rows] -= np.outer(direction[affected_rows], pivot_row)
    basis[leaving], basis_inv[leaving], bin_counts[leaving] = entering, pivot_row, step
    return leaving


def _greedy_pattern(
    sizes: np.ndarray, available: np.ndarray, capacity: int
) -> np.ndarray:
    pattern = np.zeros(len(sizes), np.int64)
    while len(feasible := np.flatnonzero((sizes <= capacity) & (available > pattern))):
        largest = feasible[-1]
        pattern[largest] = min(available[largest], capacity // sizes[largest])
        capacity -= pattern[largest] * sizes[largest]
    return pattern


def _max_copies(pattern: np.ndarray, demand: np.ndarray) -> int:
    return int((demand[pattern > 0] // pattern[pattern > 0]).min())
