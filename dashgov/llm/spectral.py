"""Eigenvectors of a symmetric matrix by spectral divide and conquer.

The orthogonal polar factor of ``a - shift`` has the eigenvectors of ``a``, with eigenvalue 1 above the shift and
-1 below it. Half of its sum with the identity is therefore the projector on the upper eigenvectors, which splits
the space in two parts that ``a`` doesn't mix. Each part is split again until it has one dimension. The polar
factor comes from the QR-based dynamically weighted Halley iteration, which needs at most about seven steps.
"""

from __future__ import annotations

import numpy as np

_EPS = np.finfo(float).eps


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal factor of the polar decomposition of a symmetric matrix that is not singular."""
    size = len(a)
    x = a / np.linalg.norm(a)
    try:  # a lower bound of the smallest singular value
        low = min(1.0, max(_EPS, 1 / np.linalg.norm(np.linalg.inv(x))))
    except np.linalg.LinAlgError:
        low = _EPS
    for _ in range(20):
        squared = low * low
        d = np.cbrt(4 * (1 - squared) / squared ** 2)
        root = np.sqrt(1 + d)
        p = root + np.sqrt(8 - 4 * d + 8 * (2 - squared) / (squared * root)) / 2
        q = (p - 1) ** 2 / 4
        r = p + q - 1
        both = np.linalg.qr(np.vstack([np.sqrt(r) * x, np.eye(size)]))[0]
        step = q / r * x + (p - q / r) / np.sqrt(r) * both[:size] @ both[size:].T
        step = (step + step.T) / 2
        low = min(1.0, low * (p + q * squared) / (1 + r * squared))
        done = np.linalg.norm(step - x) < 1e-8 and 1 - low < 1e-8
        x = step
        if done:
            break
    return x


def _shifts(a: np.ndarray):
    """Places to split the spectrum at; the mean lies strictly inside, its neighbours miss an eigenvalue on it."""
    mean = np.trace(a) / len(a)
    spread = np.linalg.norm(a - mean * np.eye(len(a))) / np.sqrt(len(a))
    yield np.median(np.diag(a))
    for i in range(len(a) + 1):
        yield mean + 0.01 * i * spread
        yield mean - 0.01 * i * spread


def _split(a: np.ndarray, basis: np.ndarray, noise: float) -> list[tuple[float, np.ndarray]]:
    """Eigenvalues with eigenvectors of ``a``, which acts on the columns of ``basis``."""
    size = len(a)
    if size == 1 or np.linalg.norm(a - np.diag(np.diag(a))) <= noise:
        return [(a[i, i], basis[:, i]) for i in range(size)]
    for shift in _shifts(a):
        projector = (polar_factor(a - shift * np.eye(size)) + np.eye(size)) / 2
        upper = int(round(np.trace(projector)))
        if 0 < upper < size and np.linalg.norm(projector @ projector - projector) < 1e-10:
            break
    else:  # all eigenvalues are equal up to rounding
        return [(a[i, i], basis[:, i]) for i in range(size)]
    turn = np.linalg.qr(projector @ np.random.default_rng(0).normal(size=(size, upper)), mode="complete")[0]
    turn = np.linalg.qr(projector @ turn[:, :upper], mode="complete")[0]
    turned = turn.T @ a @ turn
    turned = (turned + turned.T) / 2
    return _split(turned[:upper, :upper], basis @ turn[:, :upper], noise) \
        + _split(turned[upper:, upper:], basis @ turn[:, upper:], noise)


def eigenvectors(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, largest first, and its unit eigenvectors as columns in that order."""
    pairs = _split((a + a.T) / 2, np.eye(len(a)), len(a) * _EPS * np.linalg.norm(a))
    pairs.sort(key=lambda p: -p[0])
    return np.array([value for value, _ in pairs]), np.array([vector for _, vector in pairs]).T
