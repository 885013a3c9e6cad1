"""Small dense kernels that finish a per-group summary: leading eigenpair and graphical lasso.

Both take a k x k matrix that Spark has already reduced from the data, so
they run per market inside a grouped Python stage and never see rows.
"""

from __future__ import annotations

import numpy as np


#: Duality gap per series up to which a graphical lasso counts as solved.
GAP = 1e-6


def leading_eigen(cov: np.ndarray) -> tuple[float, np.ndarray]:
    """Largest eigenvalue and its unit eigenvector, largest-magnitude entry made positive."""
    vals, vecs = np.linalg.eigh((cov + cov.T) / 2.0)
    lam = float(vals[-1])
    v = vecs[:, -1].copy()
    j = int(np.argmax(np.abs(v)))
    if v[j] < 0:
        v = -v
    return lam, v


def _lasso_qp(w11: np.ndarray, s12: np.ndarray, rho: float, beta: np.ndarray, tol: float, max_iter: int) -> np.ndarray:
    """Coordinate descent for min 1/2 b'W11 b - s12'b + rho |b|_1."""
    p = len(s12)
    for _ in range(max_iter):
        delta = 0.0
        for j in range(p):
            r = s12[j] - w11[j] @ beta + w11[j, j] * beta[j]
            new = np.sign(r) * max(abs(r) - rho, 0.0) / w11[j, j]
            delta = max(delta, abs(new - beta[j]))
            beta[j] = new
        if delta < tol:
            break
    return beta


def graphical_lasso(s: np.ndarray, rho: float, tol: float = 1e-12, max_sweeps: int = 1000,
                    inner_iter: int = 10_000) -> tuple[np.ndarray, np.ndarray]:
    """Graphical lasso with the diagonal penalised.

    Maximises log det(Theta) - tr(S Theta) - rho * sum |Theta_ij| by block
    coordinate descent on W = inverse(Theta) (Friedman, Hastie and Tibshirani,
    2008).  Returns (W, Theta); W has diagonal S_ii + rho.

    The duality gap of the result bounds its distance from the optimum; a
    gap that is still wide when the sweeps run out is an error.
    """
    s = (np.asarray(s, float) + np.asarray(s, float).T) / 2.0
    k = s.shape[0]
    w = s + rho * np.eye(k)
    if k == 1:
        return w, np.array([[1.0 / w[0, 0]]])
    scale = max(np.abs(s).max(), 1e-300)
    betas = np.zeros((k, k - 1))
    for _ in range(max_sweeps):
        w_old = w.copy()
        for j in range(k):
            idx = np.array([i for i in range(k) if i != j])
            w11 = w[np.ix_(idx, idx)]
            beta = _lasso_qp(w11, s[idx, j], rho, betas[j].copy(), tol * scale, inner_iter)
            betas[j] = beta
            w12 = w11 @ beta
            w[idx, j] = w12
            w[j, idx] = w12
        if np.abs(w - w_old).max() < tol * scale * 10:
            break
    theta = np.zeros((k, k))
    for j in range(k):
        idx = np.array([i for i in range(k) if i != j])
        beta = betas[j]
        t22 = 1.0 / (w[j, j] - w[idx, j] @ beta)
        theta[j, j] = t22
        theta[idx, j] = -beta * t22
    theta = (theta + theta.T) / 2.0
    gap = float((s * theta).sum() + rho * np.abs(theta).sum()) - k
    if not abs(gap) <= GAP * k:
        raise RuntimeError(f"the graphical lasso of {k} series did not converge: duality gap {gap:.3g}; take a larger rho")
    return w, theta
