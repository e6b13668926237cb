"""Probability Jaccard similarity of weighted sets, and ProbMinHash signatures that estimate it.

See Moulton and Jiang, "Maximally Consistent Sampling and the Jaccard Index of Probability
Distributions" (2018), and Ertl, "ProbMinHash" (2020). If all weights are equal, the similarity is
the ordinary Jaccard index.
"""

import numpy as np

from tierwise.llm.arrays import GOLDEN_GAMMA, mix, offsets_to_row_indices, row_sums
from tierwise.llm.words import Bags

_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)
# Number of entries per dense block in the blockwise matrix multiplication.
_MATRIX_CELLS = 1 << 21


def _encode_arrival_times(times: np.ndarray) -> np.ndarray:
    """Encode times in the high 32 bits of a uint64, preserving sort order."""
    return times.astype(np.float32).view(np.uint32).astype(np.uint64) << 32


def compute_signatures(bags: Bags, num_registers: int) -> np.ndarray:
    """Compute ProbMinHash signatures, with one byte per bag and register.

    The probability that two bags agree in a register approximates their similarity.

    Each element seeds a Poisson process whose rate is its weight. Every arrival is assigned to a
    random register, which stores the element with the earliest arrival. An element is pruned once
    its arrival time exceeds the maximum in its bag's registers, as it can no longer update any.
    """
    registers = np.tile(
        _encode_arrival_times(np.array([np.inf])), len(bags) * num_registers
    )
    bag_indices = offsets_to_row_indices(bags.bounds)
    elements = bags.elements
    rates = bags.counts
    last_times, num_draws = np.zeros(len(elements)), 0
    while len(elements):
        # Elements of small bags stay active for many draws, so draw arrivals in growing batches.
        draw_indices = np.arange(
            num_draws + 1, num_draws + 1 + max(1, num_draws // 2), dtype=np.uint64
        )
        draws = mix(elements + draw_indices[:, None] * GOLDEN_GAMMA)
        interarrival_times = (
            -np.log(((draws >> 32).view(np.int64) + 0.5) / 2**32) / rates
        )
        times = last_times + (
            interarrival_times.cumsum(axis=0)
            if len(draw_indices) > 1
            else interarrival_times
        )
        register_indices = bag_indices * num_registers + (
            (draws & _LOW_32_BITS_MASK) * num_registers >> 32
        ).view(np.int64)
        np.minimum.at(
            registers,
            register_indices.ravel(),
            (_encode_arrival_times(times) | elements & _LOW_32_BITS_MASK).ravel(),
        )
        stop_limits = registers.reshape(-1, num_registers).max(axis=1)
        active = np.flatnonzero(
            _encode_arrival_times(times[-1]) <= stop_limits[bag_indices]
        )
        bag_indices = bag_indices[active]
        elements = elements[active]
        rates = rates[active]
        last_times = times[-1][active]
        num_draws += len(draw_indices)
    return registers.astype(np.uint8).reshape(-1, num_registers)


def probability_jaccard_similarity(
    bags: Bags, left_index: int, right_index: int
) -> float:
    """Compute the exact probability Jaccard similarity of two bags.

    This is the sum over shared ``i`` of ``1 / sum_j max(x_j / x_i, y_j / y_i)``. With elements
    sorted by ``x / y``, the maximum is the ``y`` term up to ``i`` and the ``x`` term after it.
    """
    (left, all_x), (right, all_y) = bags.row(left_index), bags.row(right_index)
    positions = np.minimum(np.searchsorted(right, left), len(right) - 1)
    is_shared = right[positions] == left
    x = all_x[is_shared]
    y = all_y[positions[is_shared]]
    order = np.argsort(x / y, kind="stable")
    x, y = x[order], y[order]
    x_suffix_sum = all_x.sum() - x.cumsum()
    y_prefix_sum = all_y.sum() - y.sum() + y.cumsum()
    return float(np.sum(1 / (x_suffix_sum / x + y_prefix_sum / y)))


def similarity_upper_bounds(bags: Bags) -> np.ndarray:
    """Compute an upper bound on the similarity of every pair of bags, exact for equal weights.

    If ``a`` and ``b`` are the fractions of two bags' weights that fall on shared elements, the
    bound is ``1 / (1 / a + 1 / b - 1)``.
    """
    bag_indices = offsets_to_row_indices(bags.bounds)
    weights = bags.counts / row_sums(bags.counts, bags.bounds)[bag_indices]
    order = np.argsort(bags.elements)
    is_repeat = np.diff(bags.elements[order]) == 0
    equals_previous = np.append(False, is_repeat)
    equals_next = np.append(is_repeat, False)
    is_shared = equals_previous | equals_next
    entries = order[is_shared]
    columns = np.cumsum(~equals_previous[is_shared]) - 1
    block_width = max(1, _MATRIX_CELLS // len(bags))
    shared_weights = np.zeros((len(bags), len(bags)))
    for block_start in range(0, columns.max(initial=-1) + 1, block_width):
        block = slice(
            *np.searchsorted(columns, [block_start, block_start + block_width])
        )
        block_weights = np.zeros((len(bags), columns[block][-1] - block_start + 1))
        block_weights[bag_indices[entries[block]], columns[block] - block_start] = (
            weights[entries[block]]
        )
        shared_weights += block_weights @ np.sign(block_weights).T
    with np.errstate(divide="ignore"):
        return 1 / (1 / shared_weights + 1 / shared_weights.T - 1)
