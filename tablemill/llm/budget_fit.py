"""Allocate a token budget across document lengths."""

import numpy as np

KNAPSACK_TOKENS = 2**14


def allocate_token_budget(
    lengths: np.ndarray,
    counts: np.ndarray,
    budget: int,
    rng: np.random.Generator,
    knapsack_tokens: int = KNAPSACK_TOKENS,
) -> np.ndarray:
    """Return the number of documents to select per length, out of the available ``counts``.

    All but the last ``knapsack_tokens`` of the budget are allocated proportionally to preserve the
    length distribution. A bounded knapsack over the unselected documents then matches the
    remaining budget exactly, or as closely as possible.
    """
    selected = _allocate_proportionally(
        lengths, counts, max(budget - knapsack_tokens, 0), rng
    )
    return selected + _solve_knapsack(
        lengths, counts - selected, budget - int(lengths @ selected), rng
    )


def _allocate_proportionally(
    lengths: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Select the same fraction of each length within the budget, using randomized rounding."""
    quotas = counts * (budget / max(int(lengths @ counts), 1))
    selected = np.floor(quotas).astype(np.int64)
    remaining = budget - int(lengths @ selected)
    fractional = np.flatnonzero((quotas > selected) & (lengths > 0))
    for i in fractional[
        np.argsort(rng.random(len(fractional)) / (quotas - selected)[fractional])
    ]:
        if lengths[i] <= remaining:
            selected[i] += 1
            remaining -= lengths[i]
    return selected


def _solve_knapsack(
    lengths: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Return the counts whose token total is closest to the budget. Ties go to the lower total."""
    # Totals of twice the budget or more are no closer than selecting nothing.
    upper_bound = max(2 * budget, 1)
    items = [
        (length_idx, num_docs)
        for length_idx in np.flatnonzero((lengths > 0) & (lengths < upper_bound))
        for num_docs in _binary_split_sizes(
            min(counts[length_idx], (upper_bound - 1) // lengths[length_idx])
        )
    ]
    reachable = np.arange(upper_bound) == 0
    last_item = np.zeros(upper_bound, np.int32)
    for item_idx in rng.permutation(len(items)):
        if reachable[budget]:
            break
        length_idx, num_docs = items[item_idx]
        weight = num_docs * lengths[length_idx]
        new_totals = np.flatnonzero(reachable[:-weight] & ~reachable[weight:]) + weight
        reachable[new_totals], last_item[new_totals] = True, item_idx

    reachable_totals = np.flatnonzero(reachable)
    total = reachable_totals[np.abs(reachable_totals - budget).argmin()]
    selected = np.zeros_like(counts)
    while total:
        length_idx, num_docs = items[last_item[total]]
        selected[length_idx] += num_docs
        total -= num_docs * lengths[length_idx]
    return selected


def _binary_split_sizes(count: int) -> list[int]:
    """Split ``count`` into powers of two and a remainder; subset sums cover 0 to ``count``."""
    sizes = []
    while count:
        sizes.append(min(2 ** len(sizes), count))
        count -= sizes[-1]
    return sizes
