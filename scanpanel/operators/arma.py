"""Autoregressive moving-average models of one short series by exact maximum likelihood.

The likelihood comes from a state-space filter.  For these models the observed
value is the first element of the state, so after each observation that element
is known and the rest of the state only moves up by one; a step costs a few
small array operations.  All orders, starting points and trial steps of the
optimiser are filtered side by side in one batch.

Coefficients are parametrised by partial autocorrelations between -1 and 1, so
every trial is stationary and invertible.  Mean and variance are solved for
exactly inside the likelihood.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

MAX_TERMS = 5
#: Level statistic above which a series is differenced: the five percent point of its distribution.
KPSS_LIMIT = 0.463
#: A variance this small against the series' own means a likelihood without bound.
DEGENERATE = 1e-14
STARTS, ITERATIONS = 5, 100
#: Gain in log likelihood below which a search ends.
TOLERANCE = 1e-4
_STEPS = np.array([1.0, 0.4, 0.1, 0.01])


@dataclass(frozen=True)
class Model:
    """A fitted model of a series after d differences."""

    p: int
    d: int
    q: int
    ar: np.ndarray
    ma: np.ndarray
    mean: float
    variance: float
    bic: float | None
    forecast: float

    def weights(self, n: int) -> np.ndarray:
        """The filter of so many terms that turns the undifferenced series into its innovations."""
        out = np.zeros(n)
        own = np.concatenate(([1.0], -self.ar))
        for _ in range(self.d):
            own = np.convolve(own, [1.0, -1.0])
        out[: len(own)] = own[:n]
        for t in range(1, n):
            for j in range(min(t, len(self.ma))):
                out[t] -= self.ma[j] * out[t - 1 - j]
        return out


def kpss_level(values: np.ndarray) -> float:
    """The statistic of the test that a series moves around a constant level."""
    n = len(values)
    e = values - values.mean()
    lags = int(3 * np.sqrt(n) / 13)
    spread = e @ e / n + 2 * sum((1 - j / (lags + 1)) * (e[j:] @ e[:-j]) / n for j in range(1, lags + 1))
    return float((np.cumsum(e) ** 2).sum() / (n * n * spread)) if spread > 0 else np.inf


def is_constant(values: np.ndarray, scale: float) -> bool:
    return len(values) < 2 or float(np.ptp(values)) <= 1e-11 * scale


def differences(values: np.ndarray, most: int = 2) -> int:
    """How often to difference a series until it moves around a constant level."""
    scale, d = float(np.abs(values).max()), 0
    while d < most and not is_constant(values, scale) and kpss_level(values) > KPSS_LIMIT:
        values, d = np.diff(values), d + 1
    return d


def coefficients(partial: np.ndarray) -> np.ndarray:
    """Autoregressive coefficients from partial autocorrelations, row by row; zeros at the end shorten the model."""
    out = np.zeros_like(partial)
    for k in range(partial.shape[1]):
        last = partial[:, k : k + 1]
        out[:, :k] = out[:, :k] - last * out[:, :k][:, ::-1]
        out[:, k] = partial[:, k]
    return out


def _initial(ar: np.ndarray, load: np.ndarray) -> np.ndarray:
    """Stationary covariance of the state before the first observation, by doubling the number of past shocks."""
    size = load.shape[1]
    move = np.zeros((len(ar), size, size))
    move[:, : ar.shape[1], 0] = ar
    move[:, np.arange(size - 1), np.arange(1, size)] = 1.0
    total = load[:, :, None] * load[:, None, :]
    open_rows = np.arange(len(ar))
    for _ in range(40):
        more = move @ total[open_rows] @ move.transpose(0, 2, 1)
        total[open_rows] += more
        left = np.abs(more).max(axis=(1, 2)) > 1e-13 * np.abs(total[open_rows]).max(axis=(1, 2))
        open_rows, move = open_rows[left], move[left]
        if not len(open_rows):
            break
        move = move @ move
    return total


def filtered(values: np.ndarray, ar: np.ndarray, ma: np.ndarray, with_mean: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Exact log likelihood, variance, mean and next value for each row of coefficients."""
    n, rows = len(values), len(ar)
    size = max(ar.shape[1], ma.shape[1] + 1)
    phi, load = np.zeros((rows, size)), np.zeros((rows, size))
    phi[:, : ar.shape[1]] = ar
    load[:, 0], load[:, 1 : 1 + ma.shape[1]] = 1.0, ma
    shocks = load[:, :, None] * load[:, None, :]
    cov = _initial(ar, load)
    # The series and a column of ones pass the same filter; the mean follows by weighted least squares.
    seen = np.stack([values, np.full(n, float(with_mean))])
    state = np.zeros((rows, 2, size))
    logs, yy, y1, one = (np.zeros(rows) for _ in range(4))
    settled = False
    for t in range(n):
        error = seen[:, t] - state[:, :, 0]
        if not settled:
            scale = np.maximum(cov[:, 0, 0], 1e-300)
            gain = cov[:, :, 0] / scale[:, None]
        logs += np.log(scale)
        yy += error[:, 0] ** 2 / scale
        y1 += error[:, 0] * error[:, 1] / scale
        one += error[:, 1] ** 2 / scale
        moved = state[:, :, 1:] + gain[:, None, 1:] * error[:, :, None]
        state = seen[:, t][None, :, None] * phi[:, None, :]
        state[:, :, :-1] += moved
        if not settled:
            rest = cov[:, 1:, 1:] - gain[:, 1:, None] * cov[:, None, 0, 1:]
            cov = shocks.copy()
            cov[:, :-1, :-1] += rest
            settled = t % 8 == 7 and float(np.abs(cov[:, 0, 0] - scale).max()) < 1e-13
    mean = np.where(one > 0, y1 / np.where(one > 0, one, 1.0), 0.0)
    variance = np.maximum((yy - mean * y1) / n, 0.0)
    floor = DEGENERATE * max(float(values @ values) / n, 1e-300)
    likelihood = -0.5 * (n * (np.log(2 * np.pi * np.maximum(variance, floor)) + 1) + logs)
    return likelihood, variance, mean, state[:, 0, 0] + mean * (1.0 - state[:, 1, 0])


def _trials(x: np.ndarray, orders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Coefficients of unbounded parameters (rows, MAX_TERMS): first those of the autoregressive terms, then the others."""
    partial, places = np.tanh(x), np.arange(MAX_TERMS)
    own = partial * (places < orders[:, :1])
    others = np.take_along_axis(partial, np.minimum(places + orders[:, :1], MAX_TERMS - 1), axis=1) * (places < orders[:, 1:])
    return coefficients(own), -coefficients(others)


def _maximised(values: np.ndarray, orders: np.ndarray, x: np.ndarray, with_mean: bool, iterations: int) -> tuple[np.ndarray, np.ndarray]:
    """Parameters of greatest likelihood from each starting point, by a quasi-Newton method run for all at once."""
    rows, size = x.shape

    def loss(points: np.ndarray, own: np.ndarray) -> np.ndarray:
        """For points (rows, trials, size)."""
        trials = points.shape[1]
        found = filtered(values, *_trials(points.reshape(-1, size), np.repeat(own, trials, axis=0)), with_mean)[0]
        return -np.nan_to_num(found, nan=-1e300).reshape(-1, trials)

    def slope(points: np.ndarray, at: np.ndarray, own: np.ndarray) -> np.ndarray:
        return np.where(np.arange(size) < own.sum(axis=1, keepdims=True), (loss(points[:, None] + 1e-6 * np.eye(size), own) - at[:, None]) / 1e-6, 0.0)

    out, best = x.copy(), loss(x[:, None], orders)[:, 0]
    going, now = np.arange(rows), best.copy()
    inverse, gradient = np.tile(np.eye(size), (rows, 1, 1)) * 0.1, slope(x, best, orders)
    for _ in range(iterations):
        way = -np.einsum("rij,rj->ri", inverse, gradient)
        uphill = (way * gradient).sum(axis=1) >= 0
        way[uphill], inverse[uphill] = -0.1 * gradient[uphill], np.eye(size) * 0.1
        way *= np.minimum(1.0, 2.0 / np.maximum(np.abs(way).max(axis=1, keepdims=True), 1e-300))
        tried = np.clip(x[:, None] + _STEPS[:, None] * way[:, None], -9.0, 9.0)
        losses = loss(tried, orders[going])
        at = losses.argmin(axis=1)
        lowest = losses[np.arange(len(at)), at]
        left = now - lowest > TOLERANCE
        # Those that no longer gain leave the batch.
        going, gradient, inverse = going[left], gradient[left], inverse[left]
        if not len(going):
            break
        moved = (tried[np.arange(len(at)), at] - x)[left]
        x, now = x[left] + moved, lowest[left]
        out[going], best[going] = x, now
        fresh = slope(x, now, orders[going])
        turned, gradient = fresh - gradient, fresh
        along = (moved * turned).sum(axis=1)
        good = along > 1e-12
        rho = np.where(good, 1.0 / np.where(good, along, 1.0), 0.0)
        side = np.eye(size) - rho[:, None, None] * moved[:, :, None] * turned[:, None, :]
        inverse = side @ inverse @ side.transpose(0, 2, 1) + rho[:, None, None] * moved[:, :, None] * moved[:, None, :]
    return out, -best


def fit(series: np.ndarray, max_terms: int = MAX_TERMS, starts: int = STARTS, iterations: int = ITERATIONS) -> Model:
    """The model with the smallest Bayesian information criterion among all orders with p + q <= max_terms.

    A series that is constant after its differences has no criterion; its
    forecast goes on as it did.
    """
    series = np.asarray(series, dtype=float)
    scale = float(np.abs(series).max())
    d = differences(series)
    values = np.diff(series, n=d)
    carried = sum(np.diff(series, n=k)[-1] for k in range(d))
    n = len(values)
    none = np.zeros(0)
    if is_constant(values, scale):
        return Model(0, d, 0, none, none, float(values[-1]), 0.0, None, float(carried + values[-1]))
    with_mean, unit = d == 0, float(np.sqrt(np.mean((values - values.mean()) ** 2)))
    scaled = values / unit
    orders = np.array([(p, q) for p in range(max_terms + 1) for q in range(max_terms + 1 - p) if max(p, q) <= n // 3])
    rng = np.random.default_rng(20)
    begin = rng.normal(0.0, 0.7, (starts, 1, MAX_TERMS))
    begin[0] = 0.05
    repeated = np.tile(orders, (starts, 1))
    x, likelihood = _maximised(scaled, repeated, np.repeat(begin, len(orders), axis=1).reshape(-1, MAX_TERMS), with_mean, iterations)
    ar, ma = _trials(x, repeated)
    _, variance, mean, following = filtered(scaled, ar, ma, with_mean)
    count = repeated.sum(axis=1) + with_mean + 1
    bic = count * np.log(n) - 2 * (likelihood - n * np.log(unit))
    # A likelihood without bound says nothing about an order, from whichever start it was found.
    unbounded = {tuple(o) for o in repeated[variance <= 10 * DEGENERATE * float(scaled @ scaled) / n].tolist()}
    bic[[tuple(o) in unbounded for o in repeated.tolist()]] = np.inf
    i = int(bic.argmin())
    p, q = map(int, repeated[i])
    return Model(p, d, q, ar[i, :p], ma[i, :q], float(mean[i]) * unit, float(variance[i]) * unit**2, float(bic[i]), float(carried + following[i] * unit))
