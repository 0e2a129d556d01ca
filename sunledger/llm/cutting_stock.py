"""Which documents share a sequence: a cutting-stock problem solved by column generation.

A pattern says how many documents of which length classes fill one sequence.
A linear program covers a histogram of classes with patterns at the least
cost; documents may also be left to a stream that is cut wherever a sequence
is full.  Patterns are not listed beforehand: a knapsack over the classes'
dual prices finds the next one that lowers the cost, until none does.
Rounding then picks lengths within the classes that fill sequences exactly.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np

CLASSES = 64
CUT_COST = 8.0  # of one cut document; a nearly empty sequence costs 1
EPSILON = 1e-7


@dataclass
class Pattern:
    """``copies`` documents of each length fill each of ``times`` sequences."""

    copies: dict[int, int]
    times: int


def fill_costs(capacity: int) -> np.ndarray:
    """Cost of a sequence by the tokens in it, for a power of two as ``capacity``.

    Only powers of two need no padding, so nothing else is allowed.  The
    emptier a sequence is, the more it costs, so that short ones are rare.
    """
    fills = np.arange(capacity + 1)
    return np.where(fills & (fills - 1), np.inf, 1 - fills / capacity)


def best_patterns(prices: np.ndarray, costs: np.ndarray, most: int = 4) -> list[np.ndarray]:
    """Up to ``most`` patterns worth more than they cost, best first, as copies of each class.

    ``prices[i]`` is the value of a document of size i + 1 and ``costs[f]`` the
    cost of a sequence filled to f.  Dynamic program over the fill.
    """
    value = np.zeros(len(costs))
    last = np.zeros(len(costs), np.int64)
    for fill in range(1, len(costs)):
        options = value[fill - 1::-1][:len(prices)] + prices[:fill]
        last[fill] = best = int(np.argmax(options))
        value[fill] = options[best]
    gains = value - costs
    found = []
    for fill in np.argsort(-gains[1:])[:most] + 1:
        if gains[fill] > EPSILON:
            copies = np.zeros(len(prices))
            while fill:
                copies[last[fill]] += 1
                fill -= last[fill] + 1
            found.append(copies)
    return found


def relaxed_solution(counts: np.ndarray, costs: np.ndarray, stream_costs: np.ndarray) -> tuple[list[np.ndarray | None], np.ndarray, np.ndarray]:
    """Columns of the best fractional solution (None: left to the stream), the use of each, and the dual prices.

    ``counts[i]`` documents of size i + 1 are to be covered.  The start leaves
    everything to the stream; simplex steps then bring in patterns.
    """
    size = len(counts)
    columns: list[np.ndarray | None] = [None] * size
    inverse, column_costs, prices = np.eye(size), stream_costs.copy(), stream_costs.copy()
    # Slightly different demands keep the simplex steps from standing still at ties.
    uses = counts + 1e-3 * np.random.default_rng(0).random(size)
    while found := best_patterns(prices, costs):
        for copies in found:
            cost = costs[int(copies @ np.arange(1, size + 1))]
            if prices @ copies - cost <= EPSILON:
                continue
            direction = inverse @ copies
            ratios = np.where(direction > EPSILON, uses / np.maximum(direction, EPSILON), np.inf)
            leaving = int(np.argmin(ratios))
            step = ratios[leaving]
            uses = np.maximum(uses - step * direction, 0)
            uses[leaving] = step
            inverse[leaving] /= direction[leaving]
            direction[leaving] = 0
            inverse -= np.outer(direction, inverse[leaving])
            columns[leaving], column_costs[leaving] = copies, cost
            prices = column_costs @ inverse
    return columns, uses, prices


def _exact_lengths(sizes: list[int], left: np.ndarray, width: int, fill: int) -> Counter | None:
    """Lengths still ``left``, near these class sizes, that add up to ``fill``; the most frequent ones are preferred."""
    chosen: Counter = Counter()
    for size in sizes[:-2]:
        near = range(max(1, size * width - width // 2), size * width + (width + 1) // 2)
        best = max(near, key=lambda length: left[length] // (chosen[length] + 1))
        chosen[best] += 1
        fill -= best
        if left[best] < chosen[best]:
            return None
    free = left.copy()
    for length, copies in chosen.items():
        free[length] = left[length] // copies - 1
    if len(sizes) == 1:
        last = np.array([fill])
        pairs = free[last]
    else:
        # The last two lengths make up the rest together; they may leave their classes a little.
        middle = sizes[-2] * width
        last = np.arange(max(1, middle - 2 * width, fill - len(left) + 1), min(middle + 2 * width, fill))
        if not len(last):
            return None
        pairs = np.where(last * 2 == fill, free[last] // 2, np.minimum(free[last], free[fill - last]))
    best = int(np.argmax(pairs))
    if pairs[best] <= 0:
        return None
    chosen.update([int(last[best])] if len(sizes) == 1 else [int(last[best]), int(fill - last[best])])
    return chosen


def plan_patterns(counts: np.ndarray, capacity: int) -> list[Pattern]:
    """Patterns that fill sequences exactly with the documents ``counts[length]`` of each length below ``capacity``.

    ``capacity`` must be a power of two of at least ``CLASSES``.  What
    rounding leaves over is planned again while that fills more sequences.  A
    document in no pattern is left for the caller to cut; among them are
    those shorter than half a class, which a cut seldom meets.
    """
    width = capacity // CLASSES
    left = np.zeros(capacity + 1, np.int64)
    left[:len(counts)] = counts
    left[0] = 0
    classes = (np.arange(capacity + 1) + width // 2) // width
    costs, stream_costs = fill_costs(capacity)[::width], np.arange(1, CLASSES + 1) / CLASSES * CUT_COST
    plan: list[Pattern] = []
    before = np.inf
    while 0 < left.sum() <= 0.9 * before:
        before = left.sum()
        demand = np.bincount(classes, weights=left, minlength=CLASSES + 1)[1:]
        columns, uses, _ = relaxed_solution(demand, costs, stream_costs)
        for i in np.argsort(-uses, kind="stable"):
            if columns[i] is None:
                continue
            sizes = np.repeat(np.arange(CLASSES, 0, -1), columns[i][::-1].astype(int)).tolist()
            fill, wanted = sum(sizes) * width, int(np.ceil(uses[i]))
            while wanted > 0 and (lengths := _exact_lengths(sizes, left, width, fill)):
                times = min(wanted, *(int(left[length]) // copies for length, copies in lengths.items()))
                for length, copies in lengths.items():
                    left[length] -= times * copies
                plan.append(Pattern(dict(lengths), times))
                wanted -= times
    return plan
