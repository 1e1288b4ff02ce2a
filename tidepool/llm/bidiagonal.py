"""Singular values and right singular vectors of a small upper triangular matrix.

Householder reflections make the matrix bidiagonal.  The differential quotient-
difference algorithm with shifts finds the squares of its singular values to
high relative accuracy, as it never subtracts what would cancel.  For each value wanted, the
factorisations from the top and from the bottom meet at the row with the smallest
remainder (a twisted factorisation), which gives the vector without iteration.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps
CLOSE = 1e-3  # relative distance of neighbouring values below which their vectors are made orthogonal


def bidiagonalise(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(diagonal, superdiagonal, V) with r = U B V' for some orthogonal U."""
    a = r.astype(float).copy()
    n = len(a)
    v = np.eye(n)

    def reflector(x: np.ndarray) -> np.ndarray | None:
        size = np.linalg.norm(x)
        if not np.any(x[1:]):
            return None
        h = x / size
        h[0] += 1.0 if h[0] >= 0 else -1.0
        return h / np.linalg.norm(h)

    for i in range(n):
        h = reflector(a[i:, i])
        if h is not None:
            a[i:, i:] -= 2 * np.outer(h, h @ a[i:, i:])
        h = reflector(a[i, i + 1 :]) if i + 2 < n else None
        if h is not None:
            a[i:, i + 1 :] -= 2 * np.outer(a[i:, i + 1 :] @ h, h)
            v[:, i + 1 :] -= 2 * np.outer(v[:, i + 1 :] @ h, h)
    return np.diag(a).copy(), np.diag(a, 1).copy(), v


def _transform(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], float, bool]:
    """The qd values less a shift, the last remainder, and whether only the last one can be negative.

    The shift is below all squares exactly if no remainder is negative.
    """
    d = q[0] - shift
    new_q, new_e = [], []
    for gap, following in zip(e, q[1:]):
        if d < 0:
            return new_q, new_e, d, False
        top = d + gap
        ratio = following / top
        new_q.append(top)
        new_e.append(gap * ratio)
        d = d * ratio - shift
    return [*new_q, d], new_e, d, True


def _shift(q: list[float], e: list[float]) -> float:
    """The smaller square of the last two rows alone: close to the smallest of all once the last rows come apart."""
    total, product = q[-2] + q[-1] + e[-1], q[-2] * q[-1]
    return 2 * product / (total + np.sqrt(max(total * total - 4 * product, 0.0)))


def squared_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Squares of the singular values of an upper bidiagonal matrix, largest first."""
    found = []
    parts = [((diagonal**2).tolist(), (above**2).tolist(), 0.0)]
    while parts:
        q, e, moved = parts.pop()
        tiny = EPS**2
        cut = next((i for i in range(len(e) - 1, -1, -1) if e[i] <= tiny * (moved + q[i + 1]) or e[i] < 1e-290), None)
        if len(q) == 1:
            found.append(q[0] + moved)
        elif cut is not None:
            parts += [(q[: cut + 1], e[:cut], moved), (q[cut + 1 :], e[cut + 1 :], moved)]
        else:
            if q[0] < q[-1]:  # small values settle fastest at the end
                q, e = q[::-1], e[::-1]
            shift = _shift(q, e)
            for _ in range(6):
                new_q, new_e, last, late = _transform(q, e, shift)
                if late and last >= 0:
                    break
                shift = max(shift + last, 0.0) if late else shift / 4  # a late failure tells the right shift
            else:
                shift = 0.0  # never fails
                new_q, new_e, *_ = _transform(q, e, shift)
            parts.append((new_q, new_e, moved + shift))
    return np.sort(np.array(found))[::-1]


def _twisted(a: np.ndarray, b: np.ndarray, value: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Multipliers from the top and from the bottom of B'B - value, and the remainder where they meet at each row."""
    n = len(a)
    down, up = np.zeros(n - 1), np.zeros(n - 1)
    s, p = np.full(n, -value), np.zeros(n)
    for i in range(n - 1):
        pivot = s[i] + a[i] ** 2 or EPS * value
        down[i] = a[i] * b[i] / pivot
        s[i + 1] = b[i] ** 2 * s[i] / pivot - value
    p[-1] = a[-1] ** 2 - value
    for i in range(n - 2, -1, -1):
        pivot = b[i] ** 2 + p[i + 1] or EPS * value
        up[i] = a[i] * b[i] / pivot
        p[i] = p[i + 1] * a[i] ** 2 / pivot - value
    return down, up, np.abs(s + p + value)


def _vector(down: np.ndarray, up: np.ndarray, row: int) -> tuple[np.ndarray, float]:
    """The unit vector of the factorisations that meet at ``row``, and its length before scaling."""
    z = np.concatenate((np.cumprod(-down[:row][::-1])[::-1], [1.0], np.cumprod(-up[row:])))
    return z / np.linalg.norm(z), float(np.linalg.norm(z))


def right_vectors(a: np.ndarray, b: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit right singular vectors, as columns, for some positive squared values, largest first."""
    out: list[np.ndarray] = []
    for j, value in enumerate(values):
        down, up, remainder = _twisted(a, b, value)
        near = [out[i] for i in range(j) if values[i] - value <= CLOSE * value]
        if not near:
            out.append(_vector(down, up, int(remainder.argmin()))[0])
            continue
        basis, best = np.array(near).T, (np.inf, None)
        for row in range(len(a)):  # of the rows to meet at, the one that adds a direction with the least error
            z, length = _vector(down, up, row)
            for _ in range(2):
                z = z - basis @ (basis.T @ z)
            rest = np.linalg.norm(z)
            if rest > EPS and (error := remainder[row] / length / rest + EPS * value / rest) < best[0]:
                best = (error, z / rest)
        out.append(best[1])
    return np.array(out).T.reshape(len(a), len(values))


def principal_directions(r: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of r'r, at most ``most``, and their unit eigenvectors as columns.

    Eigenvalues that are zero up to rounding are left out.
    """
    scale = np.abs(r).max(initial=0.0)
    if not scale:
        return np.zeros(0), np.zeros((r.shape[1], 0))
    a, b, v = bidiagonalise(r / scale)
    values = squared_values(a, b)
    values = values[values > (16 * len(a) * EPS) ** 2 * values[0]][:most]
    return values * scale**2, v @ right_vectors(a, b, values)
