"""Least angle regression with the lasso modification, from moment summaries.

The path needs only the Gram matrix of the (centred, unit-norm) columns and
their inner products with the target, so it runs on a p x p summary that
Spark computed in one aggregate (Efron, Hastie, Johnstone and Tibshirani,
2004).  Terms may leave the active set when their coefficient crosses zero.
Constant columns and columns in the span of the active set never enter and
stay at 0.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from scanpanel.operators.moments import Moments

INTERCEPT = "(Intercept)"
# Relative difference below which two correlations are equal.
TIE = 1e-11


@dataclass
class LassoPath:
    terms: list[str]
    lambdas: np.ndarray          # one per breakpoint, step 0 first
    scaled: np.ndarray           # steps x p, coefficients on the unit-norm scale
    coef: np.ndarray             # steps x p, original units
    intercepts: np.ndarray       # per step, original units (0 without intercept)
    norms: np.ndarray            # column norms used for scaling
    with_intercept: bool
    y_mean: float
    x_mean: np.ndarray

    @property
    def l1(self) -> np.ndarray:
        return np.abs(self.scaled).sum(axis=1)

    def at_fraction(self, s: float) -> tuple[float, np.ndarray]:
        """(intercept, coefficients) where the scaled L1 norm is s times its final value."""
        l1 = self.l1
        target = float(np.clip(s, 0.0, 1.0)) * l1[-1]
        if l1[-1] <= 0:
            beta_s = np.zeros(len(self.terms))
        else:
            k = int(np.searchsorted(l1, target, side="left"))
            if k <= 0:
                beta_s = self.scaled[0].copy()
            elif k >= len(l1):
                beta_s = self.scaled[-1].copy()
            else:
                lo, hi = l1[k - 1], l1[k]
                t = 0.0 if hi <= lo else (target - lo) / (hi - lo)
                beta_s = self.scaled[k - 1] + t * (self.scaled[k] - self.scaled[k - 1])
        beta = np.divide(beta_s, self.norms, out=np.zeros_like(beta_s), where=self.norms > 0)
        b0 = self.y_mean - float(self.x_mean @ beta) if self.with_intercept else 0.0
        return b0, beta


def _path_from_gram(g: np.ndarray, c0: np.ndarray, live: np.ndarray, max_steps: int, eps: float):
    p = len(c0)
    beta = np.zeros(p)
    usable = [j for j in range(p) if live[j]]
    steps = [beta.copy()]
    lambdas = [float(np.max(np.abs(c0[usable]))) if usable else 0.0]
    if not usable or lambdas[0] <= 0:
        return np.array(lambdas), np.array(steps)
    scale = lambdas[0]
    active: list[int] = []
    ignored = set(j for j in range(p) if not live[j])
    to_enter = [j for j in usable if abs(c0[j]) >= scale * (1 - TIE)]
    dropped = None
    for _ in range(max_steps):
        for j in to_enter:
            if active:
                ga = g[np.ix_(active, active)]
                resid = g[j, j] - g[j, active] @ np.linalg.solve(ga, g[active, j])
            else:
                resid = g[j, j]
            if resid <= 1e-10 * max(g[j, j], 1e-300):
                ignored.add(j)
            else:
                active.append(j)
        to_enter = []
        if not active:
            break
        c = c0 - g @ beta
        big_c = float(np.max(np.abs(c[active])))
        if big_c <= eps * scale:
            break
        waiting = {dropped}
        while True:
            sgn = np.sign(c[active])
            sgn[sgn == 0] = 1.0
            ginv_s = np.linalg.solve(g[np.ix_(active, active)], sgn)
            # A column that has only just tied must not leave zero against its correlation.
            against = [j for j, s, v in zip(active, sgn, ginv_s) if beta[j] == 0 and s * v < 0]
            if not against:
                break
            waiting.update(against)
            active = [j for j in active if j not in against]
        aa = 1.0 / np.sqrt(float(sgn @ ginv_s))
        w = aa * ginv_s
        a = g[:, active] @ w
        gamma = big_c / aa
        reach = {}
        for j in range(p):
            if j in active or j in ignored:
                continue
            for side in (1, -1):
                # A waiting column is tied on its own side and falls behind there, but can still tie on the other side.
                if j in waiting and side * c[j] > 0:
                    continue
                num, den = big_c - side * c[j], aa - side * a[j]
                if den > 1e-12 * aa:
                    reach[j] = min(reach.get(j, gamma), max(num, 0.0) / den)
        enter = [j for j, at in reach.items() if at < gamma * (1 - TIE)]
        if enter:
            first = min(reach[j] for j in enter)
            enter = [j for j in enter if reach[j] <= first + TIE * gamma]
            gamma = first
        # Lasso modification: a coefficient reaching zero leaves the active set.
        drop = None
        for pos, j in enumerate(active):
            if w[pos] != 0:
                cand = -beta[j] / w[pos]
                if 1e-15 < cand < gamma:
                    gamma, drop = cand, pos
        for pos, j in enumerate(active):
            beta[j] += gamma * w[pos]
        dropped = None
        if drop is not None:
            dropped = active.pop(drop)
            beta[dropped] = 0.0
        else:
            to_enter = enter
        if gamma > 0:
            steps.append(beta.copy())
            rest = [j for j in range(p) if j not in ignored]
            lambdas.append(float(np.max(np.abs((c0 - g @ beta)[rest]))) if rest else 0.0)
        if drop is None and not enter:
            # The step ran to the least-squares fit on the active set.
            break
    else:
        raise ArithmeticError(f"the lasso path did not reach its end in {max_steps} steps")
    return np.array(lambdas), np.array(steps)


def lasso_path(m: Moments, y: str, xs: Sequence[str], intercept: bool = True,
               raw: tuple[int, np.ndarray, np.ndarray] | None = None, max_steps: int | None = None,
               eps: float = 1e-12) -> LassoPath:
    """The full lasso path of y on xs.

    With ``intercept`` the columns are centred (``m`` holds centred
    moments).  Without it, ``raw`` must give (n, X'X, X'y) uncentred, with
    X'X over xs and X'y for y.  Columns are scaled to unit Euclidean norm.
    """
    xs = list(xs)
    p = len(xs)
    if intercept:
        ix = [m.index(x) for x in xs]
        iy = m.index(y)
        gram = m.cross[np.ix_(ix, ix)]
        xty = m.cross[ix, iy]
        x_mean, y_mean = m.mean[ix], float(m.mean[iy])
    else:
        _, gram, xty = raw
        x_mean, y_mean = np.zeros(p), 0.0
    diag = np.clip(np.diag(gram), 0.0, None)
    norms = np.sqrt(diag)
    live = norms > 1e-12 * max(norms.max(initial=0.0), 1e-300)
    safe = np.where(live, norms, 1.0)
    g = gram / np.outer(safe, safe)
    c0 = xty / safe
    g[~live, :] = 0.0
    g[:, ~live] = 0.0
    c0[~live] = 0.0
    lambdas, scaled = _path_from_gram(g, c0, live, max_steps or 8 * p + 8, eps)
    coef = np.where(live, scaled / safe, 0.0)
    intercepts = y_mean - coef @ x_mean if intercept else np.zeros(len(coef))
    return LassoPath(xs, lambdas, scaled, coef, np.asarray(intercepts), np.where(live, norms, 0.0),
                     intercept, y_mean, x_mean)


def heldout_sse(part: Moments, y: str, xs: Sequence[str], b0: float, beta: np.ndarray) -> float:
    """Sum of squared prediction errors of y - b0 - x beta over the rows summarised by part."""
    ix = [part.index(x) for x in xs]
    iy = part.index(y)
    if part.n == 0:
        return 0.0
    cxx = part.cross[np.ix_(ix, ix)]
    cxy = part.cross[ix, iy]
    cyy = part.cross[iy, iy]
    centred = cyy - 2.0 * float(beta @ cxy) + float(beta @ cxx @ beta)
    mean_err = part.mean[iy] - b0 - float(part.mean[ix] @ beta)
    return max(centred, 0.0) + part.n * mean_err * mean_err
