"""NumPy routines that run on executors, on one block or batch of counters at a time."""

import sys
import warnings

import numpy as np
from pyspark import cloudpickle

# Pickle these functions by value, so executors need NumPy but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A two-way fit has converged when no ratio of two factors changes by more than this in a step.
TOLERANCE = 1e-6
MAX_STEPS = 200


def resampled_totals(
    pairs: np.ndarray,
    seed: int,
    block: int,
    group_size: int,
    block_size: int,
    n_resamples: int,
) -> np.ndarray:
    """Compute one block's partial sums for ``n_resamples`` bootstrap resamples of its group.

    Each resample draws ``group_size`` pairs from the whole group. ``pairs`` is flattened. Returns
    the per-resample sums of the first values, followed by those of the second values.
    """
    seed = int(seed) % 2**64
    first, second = pairs.reshape(-1, 2).T.astype(float)
    counts = count_draws_in_block(seed, block, group_size, block_size, n_resamples)
    indices = np.random.default_rng([seed, block]).integers(
        len(first), size=counts.sum()
    )
    resample_ids = np.repeat(np.arange(n_resamples), counts)
    totals = [
        np.bincount(resample_ids, values[indices], n_resamples)
        for values in (first, second)
    ]
    return np.concatenate(totals)


def count_draws_in_block(
    seed: int, block: int, group_size: int, block_size: int, n_resamples: int
) -> np.ndarray:
    """Count each resample's draws from one block. All blocks except the last must be full.

    The group is bisected recursively, and the draws are split binomially between the halves.
    Every block recomputes its ancestors' splits from the same seeds, so the counts of all blocks
    form a single multinomial sample without any communication between blocks.
    """
    counts = np.full(n_resamples, group_size)
    low, high = 0, -(-group_size // block_size)
    while high - low > 1:
        middle = (low + high) // 2
        n_members = min(high * block_size, group_size) - low * block_size
        lower_prob = (middle - low) * block_size / n_members
        lower_counts = np.random.default_rng([seed, low, high]).binomial(
            counts, lower_prob
        )
        if block < middle:
            high, counts = middle, lower_counts
        else:
            low, counts = middle, counts - lower_counts
    return counts


def fit_moments(cells: np.ndarray, log_factors: np.ndarray) -> np.ndarray:
    """Compute one block's contribution to a Newton step of the two-way fit.

    ``cells`` is a flattened counter-by-month matrix, with 0 for missing observations. Given the
    month factors, each counter's level is determined by its total. The result is also flattened:
    one row of residual sums (observed minus fitted) per month, then the month-by-month coupling
    weights. Results are additive across blocks.
    """
    observed = cells.reshape(-1, len(log_factors))
    shares = (observed > 0) * np.exp(log_factors)
    shares /= shares.sum(axis=1, keepdims=True)
    fitted = shares * observed.sum(axis=1, keepdims=True)
    return np.vstack([(observed - fitted).sum(axis=0), fitted.T @ shares]).ravel()


def linked_months(moments: np.ndarray, n_months: int) -> np.ndarray:
    """Label each month with the first month of its connected component, or -1 if unobserved.

    Two months are adjacent if a counter has observations in both.
    """
    reachable = moments[n_months:].reshape(n_months, n_months) > 0
    while not np.array_equal(
        expanded := reachable.astype(float) @ reachable > 0, reachable
    ):
        reachable = expanded
    return np.where(reachable.any(axis=1), reachable.argmax(axis=1), -1).astype(float)


def newton_step(moments: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """Compute the damped Newton update to the log factors.

    The first month of each connected component is held constant to fix the scale. Damping a step
    of spread r to log(1 + r) guarantees progress without a line search (Bach, "Self-concordant
    analysis for logistic regression", 2010), so each step needs only one pass.
    """
    n_months = len(anchors)
    residuals = moments[:n_months]
    weights = moments[n_months:].reshape(n_months, n_months)
    weights = weights - np.diag(np.diag(weights))
    hessian = np.diag(weights.sum(axis=1)) - weights
    is_free = (anchors >= 0) & (anchors != np.arange(n_months))
    step = np.zeros(n_months)
    step[is_free] = np.linalg.solve(
        hessian[np.ix_(is_free, is_free)], residuals[is_free]
    )
    spread = np.ptp(step)
    return step * np.log1p(spread) / spread if spread else step


def fit_block(cells: np.ndarray, n_months: int) -> np.ndarray:
    """Run the two-way fit on one block. Return its log factors, then its :func:`linked_months`."""
    log_factors = np.zeros(n_months)
    moments = fit_moments(cells, log_factors)
    anchors = linked_months(moments, n_months)
    for _ in range(MAX_STEPS):
        step = newton_step(moments, anchors)
        log_factors += step
        if np.ptp(step) <= TOLERANCE:
            return np.concatenate([log_factors, anchors])
        moments = fit_moments(cells, log_factors)
    raise ArithmeticError(f"month factors did not settle in {MAX_STEPS} steps")


def off_usual(history: np.ndarray) -> list[np.ndarray]:
    """Return each open month's log deviation from its counter's median for that calendar month.

    ``history`` is a counter-by-month matrix covering whole years, with NaN for missing values.
    """
    by_year = np.log1p(_mask_non_positive(history)).reshape(len(history), -1, 12)
    return [(by_year - _nanmedian(by_year)[:, None]).reshape(history.shape)]


def decompose(
    history: np.ndarray,
    network: np.ndarray,
    lead_ins: list[list[int]],
    seasons: list[list[int]],
) -> list[np.ndarray]:
    """Return each counter's monthly baseline, seasonal shape, and lead-in and season deviations.

    A month in which the road is usually closed has a baseline of 0 and no shape or deviation.
    """
    detrended = np.where(history == 0, 0, np.log1p(history) - network)
    usual = _nanmedian(detrended.reshape(len(detrended), -1, 12))
    open_baseline = _mask_non_positive(usual)
    deviation = np.where(
        history > 0, detrended - np.tile(open_baseline, len(network) // 12), np.nan
    )
    return [usual, open_baseline - _nanmedian(open_baseline)[:, None]] + [
        np.column_stack([_nanmedian(deviation[:, indices]) for indices in periods])
        for periods in (lead_ins, seasons)
    ]


def project(
    usual: np.ndarray,
    lead_in: np.ndarray,
    months: list[int],
    common_shape: np.ndarray,
    network_now: float,
    carry_over: float,
) -> list[np.ndarray]:
    """Forecast each counter's traffic in the zero-based ``months`` from its latest lead-in.

    Months that a counter has never observed are imputed from its level and the common seasonal
    shape.
    """
    level = _nanmedian(_mask_non_positive(usual) - common_shape)[:, None]
    expected = np.where(np.isnan(usual), level + common_shape, usual)[:, months]
    change = network_now + carry_over * np.nan_to_num(lead_in[:, :1])
    return [np.where(expected > 0, np.maximum(np.expm1(expected + change), 0), 0)]


def _mask_non_positive(values: np.ndarray) -> np.ndarray:
    return np.where(values > 0, values, np.nan)


def _nanmedian(values: np.ndarray) -> np.ndarray:
    """Return the median along axis 1, ignoring NaN. All-NaN slices yield NaN without a warning."""
    with warnings.catch_warnings():
        warnings.simplefilter("ignore", RuntimeWarning)
        return np.nanmedian(values, axis=1)
