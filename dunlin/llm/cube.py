"""Balanced sampling by the cube method (Deville and Tillé, 2004), constrained on total size and number of units.

Inclusion probabilities follow a random walk that preserves both expected totals until they reach 0 or 1. Every step
has zero mean, so each unit's probability of selection is unchanged. All functions expect units in descending size order.
"""

import numpy as np

EPSILON = 1e-9

# Maximum number of undecided units passed to the approach phase and to the landing phase, respectively.
APPROACH_UNITS = 64
LANDING_UNITS = 8


def run_flight_phase(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Round inclusion probabilities to 0 or 1 until at most `APPROACH_UNITS` units are undecided.

    The largest units are rounded first, while enough others remain to compensate. The rest are close in size to their
    neighbours, so disjoint triples are updated together, and each step decides one unit per triple.
    """
    probs = _round_largest_first(
        probs, sizes, rng, leave=max(len(probs) - APPROACH_UNITS, APPROACH_UNITS)
    )
    while len(undecided := _undecided_indices(probs)) > APPROACH_UNITS:
        triples = undecided[: len(undecided) // 3 * 3].reshape(-1, 3)
        directions = np.cross(sizes[triples], np.ones(3))
        directions[~directions.any(axis=1)] = 1, -1, 0
        probs[triples] = _random_walk_step(probs[triples], directions, rng)
    return probs


def run_approach_phase(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Round the units left by the flight phase, largest first, so that at most `LANDING_UNITS` small ones remain."""
    return _round_largest_first(probs, sizes, rng, leave=LANDING_UNITS)


def run_landing_phase(probs: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Round the remaining units to minimise the error in total size, with a unit count error of at most about one."""
    undecided = _undecided_indices(probs)
    roundings = np.arange(1 << len(undecided))[:, None] >> np.arange(len(undecided)) & 1
    errors = roundings - probs[undecided]
    count_penalty = 1 + (np.median(sizes[undecided]) if len(undecided) else 0)
    costs = np.abs(errors @ sizes[undecided]) + count_penalty * np.floor(
        np.abs(errors.sum(axis=1)) + EPSILON
    )
    rounded_probs = probs.copy()
    rounded_probs[undecided] = roundings[np.argmin(costs)]
    return rounded_probs


def _round_largest_first(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator, leave: int
) -> np.ndarray:
    """Step the largest adjustable unit towards 0 or 1, rebalancing the rest, until at most `leave` are undecided."""
    probs = probs.copy()
    while len(undecided := _undecided_indices(probs)) > leave:
        variances = probs[undecided] * (1 - probs[undecided])
        centred_sizes = sizes[undecided] - sizes[undecided[0]]
        centred_sizes -= np.average(centred_sizes, weights=variances)
        # Project the two largest units' basis vectors onto the null space. The first is zero if all other sizes are equal.
        projection = 1 / variances.sum() + np.outer(
            centred_sizes[:2], centred_sizes
        ) / (variances @ centred_sizes**2 or 1)
        directions = np.eye(2, len(undecided)) - variances * projection
        first_nonzero = np.argmax(np.abs(directions).max(axis=1) > 1e-6)
        probs[undecided] = _random_walk_step(
            probs[None, undecided], directions[None, first_nonzero], rng
        )[0]
    return probs


def _undecided_indices(probs: np.ndarray) -> np.ndarray:
    return np.flatnonzero((probs > 0) & (probs < 1))


def _random_walk_step(
    probs: np.ndarray, directions: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Move each row forward or backward along its direction to a face of the unit cube, with zero expected change."""
    with np.errstate(divide="ignore"):
        max_forward = (
            np.where(directions > 0, 1 - probs, probs) / np.abs(directions)
        ).min(axis=1)
        max_backward = (
            np.where(directions > 0, probs, 1 - probs) / np.abs(directions)
        ).min(axis=1)
    step = np.where(
        rng.random(len(probs)) * (max_forward + max_backward) < max_backward,
        max_forward,
        -max_backward,
    )
    new_probs = probs + step[:, None] * directions
    return np.where(
        new_probs < EPSILON, 0.0, np.where(new_probs > 1 - EPSILON, 1.0, new_probs)
    )
