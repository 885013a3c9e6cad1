"""Outlier detection in one short time series (Chen and Liu, 1993).

Three event types, each a pattern P added to the series at time t0:

    AO  additive outlier    P = 1 at t0 only
    LS  level shift         P = 1 from t0 on
    TC  temporary change    P = delta^k at t0 + k (delta = 0.7)

The series is filtered by a model chosen by BIC: by default one with
autoregressive and moving-average terms, fitted by exact maximum likelihood
(``operators.arma``), or, for very many series, an autoregressive one of at
most two terms and one difference, fitted by conditional least squares.
Each event's effect on the residuals is the filter applied to its pattern;
one pass from the last month to the first gives the effects of all months;
the t statistic of the best-fitting effect at each time is compared with a
critical value (3 for n <= 50, 4 for n >= 450, linear between), residuals
being scaled by 1.483 x MAD.  Events above it are removed from the series
and the search repeats; finally all events are refitted jointly and those
no longer significant are dropped one at a time.

A series is a NumPy vector ordered by position; missing periods have
already closed up.  Series shorter than ``min_length`` or with no spread
return no events.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from scanpanel.operators.arma import fit

TYPES = ("AO", "LS", "TC")
TC_DELTA = 0.7
#: First points that the longest model needs to start from.
SKIPPED = 3


@dataclass
class Event:
    position: int      # 0-based index into the series
    kind: str
    effect: float
    tstat: float


def critical_value(n: int) -> float:
    if n <= 50:
        return 3.0
    if n >= 450:
        return 4.0
    return 3.0 + (n - 50) / 400.0


def pattern(kind: str, n: int, t0: int, delta: float = TC_DELTA) -> np.ndarray:
    p = np.zeros(n)
    if kind == "AO":
        p[t0] = 1.0
    elif kind == "LS":
        p[t0:] = 1.0
    else:
        p[t0:] = delta ** np.arange(n - t0)
    return p


@dataclass
class Filter:
    """Turns a series into its residuals, which are valid from the position start on."""

    weights: np.ndarray
    base: np.ndarray | float
    constant: float
    start: int

    def __call__(self, values: np.ndarray) -> np.ndarray:
        return np.convolve(values, self.weights)[: len(values)]

    def residuals(self, y: np.ndarray) -> np.ndarray:
        return (self(y - self.base) - self.constant)[self.start :]


def _fit_ar(y: np.ndarray, p: int, d: int) -> tuple[float, Filter] | None:
    """Criterion and filter of an autoregressive model by conditional least squares.

    Every candidate is fitted and scored on the same points, from SKIPPED on,
    so the choice does not depend on the unit of the series.
    """
    w = np.diff(y, n=d) if d else y
    m, first = len(w), SKIPPED - d
    if m - first <= p + 2:
        return None
    target = w[first:]
    x = np.column_stack([np.ones(m - first)] + [w[first - i:m - i] for i in range(1, p + 1)])
    coef, *_ = np.linalg.lstsq(x, target, rcond=None)
    resid = target - x @ coef
    s2 = max(float(resid @ resid) / len(resid), 1e-30 * float(y @ y) / len(y), 1e-300)
    bic = len(resid) * np.log(s2) + (p + 1) * np.log(len(resid))
    phi = np.concatenate([[1.0], -coef[1:]])
    diff = np.array([1.0]) if d == 0 else np.array([1.0, -1.0])
    return bic, Filter(np.convolve(phi, diff), 0.0, float(coef[0]), p + d)


def autoregressive(y: np.ndarray) -> Filter | None:
    """The filter of the best model with at most two autoregressive terms and one difference."""
    fits = [fit for d in (0, 1) for p in (0, 1, 2) if (fit := _fit_ar(y, p, d)) is not None]
    return min(fits, key=lambda fit: fit[0])[1] if fits else None


def moving_average(y: np.ndarray) -> Filter | None:
    """The filter of the best model with up to three autoregressive and moving-average terms."""
    model = fit(y, max_terms=3, starts=2)
    if model.bic is None:
        return autoregressive(y)
    # Without its first points' line a differenced series starts at zero, as the filter assumes.
    base = model.mean if model.d == 0 else y[0] + (np.arange(len(y)) * (y[1] - y[0]) if model.d == 2 else 0.0)
    weights = model.weights(len(y))
    last = int(np.flatnonzero(np.abs(weights) > 1e-12)[-1])
    return Filter(weights[: last + 1], base, 0.0, model.p + model.d)


def _scale(e: np.ndarray) -> float:
    med = np.median(e)
    return 1.483 * float(np.median(np.abs(e - med)))


def _running(values: np.ndarray, decay: float) -> np.ndarray:
    """Each value plus the decayed total of those before it."""
    out, total = np.empty_like(values), 0.0
    for i, value in enumerate(values.tolist()):
        total = value + decay * total
        out[i] = total
    return out


def month_statistics(e: np.ndarray, weights: np.ndarray, start: int, delta: float) -> tuple[np.ndarray, np.ndarray]:
    """Best effect and its size in residual units for each event type and month, from residuals after start.

    An event's trace in the residuals is the filter applied to its pattern.
    Summing residuals backwards first, as the pattern runs forwards, leaves
    only the filter's few terms for each month.
    """
    n = start + len(e)
    back = np.concatenate([np.zeros(start), e])[::-1]
    unit = np.zeros(n)
    unit[: len(weights)] = weights[:n]
    effects, sizes = np.zeros((3, n)), np.zeros((3, n))
    for row, decay in enumerate((0.0, 1.0, delta)):
        summed = np.concatenate([_running(back, decay)[::-1], np.zeros(len(weights) - 1)])
        product = np.correlate(summed, weights, "valid")
        norm = np.cumsum(_running(unit, decay) ** 2)[::-1]
        effects[row] = np.divide(product, norm, out=np.zeros(n), where=norm > 0)
        sizes[row] = effects[row] * np.sqrt(norm)
    effects[:, :start] = sizes[:, :start] = 0.0
    return effects, sizes


def _locate(y: np.ndarray, cval: float, delta: float, choose: Callable) -> list[Event]:
    n = len(y)
    adjusted = y.copy()
    found: dict[int, Event] = {}
    while len(found) < n:
        model = choose(adjusted)
        if model is None:
            break
        e = model.residuals(adjusted)
        sigma = _scale(e)
        if not sigma > 0:
            break
        effects, sizes = month_statistics(e, model.weights, model.start, delta)
        kinds = np.abs(sizes).argmax(axis=0)
        strong = np.flatnonzero(np.abs(sizes).max(axis=0) > cval * sigma)
        new = [Event(t, TYPES[kinds[t]], float(effects[kinds[t], t]), float(sizes[kinds[t], t] / sigma))
               for t in strong.tolist() if t not in found]
        if not new:
            break
        # Keep the strongest event among neighbours; the others are echoes of it.
        new.sort(key=lambda ev: -abs(ev.tstat))
        kept: list[Event] = []
        for ev in new:
            if all(abs(ev.position - k.position) > 1 for k in kept):
                kept.append(ev)
        for ev in kept:
            found[ev.position] = ev
            adjusted = adjusted - ev.effect * pattern(ev.kind, n, ev.position, delta)
    return sorted(found.values(), key=lambda ev: ev.position)


def _joint(y: np.ndarray, events: list[Event], cval: float, delta: float, choose: Callable) -> list[Event]:
    n = len(y)
    events = list(events)
    while events:
        cleaned = y.copy()
        for ev in events:
            cleaned -= ev.effect * pattern(ev.kind, n, ev.position, delta)
        model = choose(cleaned)
        if model is None:
            return []
        start = model.start
        z = model(y - model.base)[start:]
        cols = [np.ones(n - start)] + [model(pattern(ev.kind, n, ev.position, delta))[start:] for ev in events]
        x = np.column_stack(cols)
        coef, *_ = np.linalg.lstsq(x, z, rcond=None)
        resid = z - x @ coef
        dof = len(z) - x.shape[1]
        if dof <= 0:
            return []
        s2 = float(resid @ resid) / dof
        try:
            cov = s2 * np.linalg.inv(x.T @ x)
        except np.linalg.LinAlgError:
            cov = s2 * np.linalg.pinv(x.T @ x)
        se = np.sqrt(np.clip(np.diag(cov)[1:], 1e-300, None))
        tstats = coef[1:] / se
        weakest = int(np.argmin(np.abs(tstats)))
        if abs(tstats[weakest]) >= cval:
            return [Event(ev.position, ev.kind, float(coef[i + 1]), float(tstats[i]))
                    for i, ev in enumerate(events)]
        events.pop(weakest)
    return []


def detect(y: np.ndarray, cval: float | None = None, delta: float = TC_DELTA, min_length: int = 12,
           choose: Callable = moving_average) -> list[Event]:
    """Events of one series, ordered by position; choose picks the model that filters it."""
    y = np.asarray(y, dtype=float)
    n = len(y)
    if n < min_length or not np.all(np.isfinite(y)) or np.ptp(y) <= 0:
        return []
    cval = critical_value(n) if cval is None else cval
    located = _locate(y, cval, delta, choose)
    return _joint(y, located, cval, delta, choose) if located else []
