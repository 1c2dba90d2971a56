"""Eigenvalues and eigenvectors of an integer symmetric matrix without negative eigenvalues.

The characteristic polynomial is found exactly: modulo many primes, by reduction
to Hessenberg form, and put together by the Chinese remainder theorem. All its
roots are real, so the sign changes of the polynomial moved by ``a`` count exactly
the roots above ``a``, and halving an interval finds each root to as many digits as
wanted. Eigenvectors follow by inverse iteration in fixed-point integers.
"""

from __future__ import annotations

from math import comb, isqrt

import numpy as np

#: Binary digits behind the point of an eigenvalue.
DIGITS = 128
#: Binary digits behind the point while solving for eigenvectors.
_POINT = 3 * DIGITS


def primes(count: int) -> list[int]:
    """The largest ``count`` primes below 2**31, whose products fit 64 bits."""
    found, n = [], 2**31 - 1
    while len(found) < count:
        if all(pow(a, n - 1, n) == 1 for a in (2, 3, 5, 7)) and all(n % q for q in range(3, isqrt(n) + 1, 2)):
            found.append(n)
        n -= 2
    return found


def primes_needed(trace: int, size: int) -> int:
    """How many primes exceed twice any coefficient: of given trace, equal eigenvalues give the largest."""
    most = max(comb(size, k) * (trace // size + 1) ** k for k in range(size + 1))
    return (2 * most).bit_length() // 30 + 1


def polynomial_modulo(matrix: np.ndarray, p: int) -> list[int]:
    """Coefficients of the characteristic polynomial modulo ``p``, the constant one first."""
    h, d = (matrix % p).astype(np.int64), len(matrix)
    for k in range(d - 2):
        below = np.flatnonzero(h[k + 1 :, k])
        if not len(below):
            continue
        pivot = k + 1 + int(below[0])
        h[[k + 1, pivot]] = h[[pivot, k + 1]]
        h[:, [k + 1, pivot]] = h[:, [pivot, k + 1]]
        factor = h[k + 2 :, k] * pow(int(h[k + 1, k]), -1, p) % p
        h[k + 2 :] = (h[k + 2 :] - factor[:, None] * h[k + 1] % p) % p
        h[:, k + 1] = (h[:, k + 1] + (h[:, k + 2 :] * factor % p).sum(1)) % p
    leading = np.zeros((d + 1, d + 1), np.int64)  # row k: polynomial of the leading k rows and columns
    leading[0, 0] = 1
    for k in range(d):
        row = -h[k, k] * leading[k] % p
        row[1:] += leading[k, :-1]
        product = 1
        for i in range(k - 1, -1, -1):
            product = product * int(h[i + 1, i]) % p
            if not product:
                break
            row -= int(h[i, k]) * product % p * leading[i] % p
        leading[k + 1] = row % p
    return leading[d].tolist()


def polynomial(residues: dict[int, list[int]]) -> list[int]:
    """The integer coefficients that leave these residues, by prime."""
    modulus, out = 1, [0] * len(next(iter(residues.values())))
    for p, rest in residues.items():
        inverse = pow(modulus, -1, p)
        out = [x + modulus * ((r - x) * inverse % p) for x, r in zip(out, rest)]
        modulus *= p
    return [x - modulus if 2 * x > modulus else x for x in out]


def roots_above(coefficients: list[int], a: int) -> int:
    """How many roots lie above ``a``, counted as often as they occur; all roots must be real."""
    left, moved = list(coefficients), []
    while left:  # dividing by x - a again and again leaves the moved polynomial's coefficients
        for k in range(len(left) - 2, -1, -1):
            left[k] += a * left[k + 1]
        moved.append(left.pop(0))
    signs = [x > 0 for x in moved if x]
    return sum(x != y for x, y in zip(signs, signs[1:]))


def eigenpair(matrix: np.ndarray, coefficients: list[int], rank: int) -> tuple[float, np.ndarray]:
    """The ``rank``-th largest eigenvalue (from 1) and its unit eigenvector, largest entry positive.

    Equal eigenvalues get orthogonal vectors of one basis, which each call finds
    alike. An eigenvalue of zero gives no meaningful vector.
    """
    d = len(matrix)
    fine = [c << DIGITS * (d - k) for k, c in enumerate(coefficients)]  # roots times 2**DIGITS
    low, high = -1, int(np.trace(matrix)) + 1 << DIGITS
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (middle, high) if roots_above(fine, middle) >= rank else (low, middle)
    first, last = roots_above(fine, high), roots_above(fine, low)
    basis = _null_space(matrix, high, last - first)
    vector = basis[rank - first - 1]
    vector = vector / np.sqrt((vector * vector).sum())
    return high / 2**DIGITS, vector * np.sign(vector[np.argmax(np.abs(vector))])


def _null_space(matrix: np.ndarray, root: int, size: int) -> np.ndarray:
    """Orthogonal vectors that ``matrix`` less ``root`` / 2**DIGITS shrinks most, by inverse iteration."""
    d, one = len(matrix), 1 << _POINT
    left = matrix.astype(object) * one - np.eye(d, dtype=int).astype(object) * (root << _POINT - DIGITS)
    right = np.random.default_rng(0).integers(-(2**31), 2**31, (d, size)).astype(object) * (one >> 31)
    factors = []
    for k in range(d):
        pivot = k + max(range(d - k), key=lambda i: abs(left[k + i, k]))
        left[[k, pivot]] = left[[pivot, k]]
        left[k, k] = left[k, k] or 1
        factor = (left[k + 1 :, k] << _POINT) // left[k, k]
        left[k + 1 :, k:] -= np.outer(factor, left[k, k:]) >> _POINT
        factors.append((pivot, factor))
    for _ in range(3):
        for k, (pivot, factor) in enumerate(factors):
            right[[k, pivot]] = right[[pivot, k]]
            right[k + 1 :] -= np.outer(factor, right[k]) >> _POINT
        for k in range(d - 1, -1, -1):
            right[k] = ((right[k] - ((left[k, k + 1 :, None] * right[k + 1 :]).sum(0) >> _POINT)) << _POINT) // left[k, k]
        for j in range(size):
            for i in range(j):
                right[:, j] -= right[:, i] * (right[:, i] * right[:, j]).sum() >> 2 * _POINT
            length = isqrt((right[:, j] * right[:, j]).sum())
            right[:, j] = (right[:, j] << _POINT) // length
    return (right.T / one).astype(float)
