"""Eigenvectors of a symmetric matrix by spectral divide and conquer (Nakatsukasa and Higham, 2013).

The orthogonal polar factor of A - sI has the same eigenvectors as A, with eigenvalue 1 for those
above the shift s and -1 for those below. This yields the projector onto the upper invariant
subspace. In a basis of that subspace and its complement, A is block diagonal, and its two blocks
are split recursively. The polar factor is computed with the QR-based dynamically weighted Halley
iteration (QDWH).
"""

import numpy as np

EPSILON = np.finfo(float).eps
MAX_HALLEY_STEPS, MAX_SHIFTS = 30, 20


def leading_eigenpairs(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the top `k` eigenvalues in descending order, and their unit eigenvectors as columns.

    Upper blocks are split first, and blocks below the top `k` are skipped. Repeated eigenvalues get
    an arbitrary orthonormal basis of their eigenspace. Each vector's largest-magnitude entry is
    positive.
    """
    size, rng = len(matrix), np.random.default_rng(0)
    tolerance = EPSILON * np.linalg.norm(matrix)
    eigenvectors, stack = np.empty((size, 0)), [(np.eye(size), matrix)]
    while stack and eigenvectors.shape[1] < k:
        basis, block = stack.pop()
        if np.linalg.norm(block - np.diag(np.diag(block))) <= tolerance:
            eigenvectors = np.hstack([eigenvectors, basis])
            continue
        # Only differences between eigenvalues matter, and centering helps separate close ones.
        block = block - np.trace(block) / len(block) * np.eye(len(block))
        for subspace in split_spectrum(block, rng):
            projected = subspace.T @ block @ subspace
            stack.append((basis @ subspace, (projected + projected.T) / 2))

    eigenvalues = np.einsum("ij,ij->j", eigenvectors, matrix @ eigenvectors)
    order = np.argsort(-eigenvalues, kind="stable")[:k]
    signs = [np.sign(max(vector, key=abs)) for vector in eigenvectors.T[order]]
    return eigenvalues[order], eigenvectors[:, order] * signs


def split_spectrum(
    block: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Return orthonormal bases of lower and upper invariant subspaces of a non-diagonal block.

    The initial shift is the median of the diagonal. A shift that coincides with an eigenvalue does
    not split cleanly, so the split is retried with a random shift near the mean eigenvalue.
    """
    size, scale = len(block), np.linalg.norm(block)
    shift = np.median(np.diag(block))
    identity = np.eye(size)
    for _ in range(MAX_SHIFTS):
        projector = (polar_factor(block - shift * identity) + identity) / 2
        if 0 < (rank := round(np.trace(projector))) < size:
            initial_basis = np.linalg.qr(projector @ rng.normal(size=(size, rank))).Q
            basis = np.linalg.qr(projector @ initial_basis, mode="complete").Q
            lower, upper = basis[:, rank:], basis[:, :rank]
            if np.linalg.norm(lower.T @ block @ upper) <= 10 * size * EPSILON * scale:
                return lower, upper
        shift = (np.trace(block) + rng.uniform(-1, 1) * scale) / size
    raise ArithmeticError("No shift splits the spectrum")


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """Compute the orthogonal polar factor of a symmetric matrix without matrix inversion.

    Each iteration applies the rational function that best maps singular values in [`bound`, 1]
    towards 1. Starting from a lower bound of machine epsilon, six iterations suffice.
    """
    size, bound = len(matrix), EPSILON
    current = matrix / np.linalg.norm(matrix)
    for _ in range(MAX_HALLEY_STEPS):
        a, b, c = _halley_weights(bound)
        q = np.linalg.qr(np.vstack([np.sqrt(c) * current, np.eye(size)])).Q
        updated = b / c * current + (a - b / c) / np.sqrt(c) * q[:size] @ q[size:].T
        previous = current
        current = (updated + updated.T) / 2
        bound = min(bound * (a + b * bound**2) / (1 + c * bound**2), 1.0)
        if (
            1 - bound <= 5 * EPSILON
            and np.linalg.norm(current - previous) ** 3 <= 5 * EPSILON
        ):
            break
    return current


def _halley_weights(bound: float) -> tuple[float, float, float]:
    d = np.cbrt(4 * (1 - bound**2) / bound**4)
    root = np.sqrt(1 + d)
    a = root + np.sqrt(8 - 4 * d + 8 * (2 - bound**2) / (bound**2 * root)) / 2
    b = (a - 1) ** 2 / 4
    return a, b, a + b - 1
