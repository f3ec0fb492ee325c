"""Leading eigenvectors of a symmetric matrix by spectrum slicing.

The signs of D in the factorisation LDL' of a matrix less a shift tell how many eigenvalues
lie above the shift.  Bisection with these counts shuts each leading eigenvalue in an interval
of its own, Rayleigh quotient iteration then finds it with its vector, and counts on both
sides of the result certify its number.
"""

from __future__ import annotations

import numpy as np

# Bunch and Parlett's bound between pivots of one row and of two.
_ALPHA = (1 + 17**0.5) / 8


def count_above(matrix: np.ndarray, shift: float) -> int:
    """Number of eigenvalues of ``matrix`` above ``shift``: the positive part of D, with complete pivoting."""
    rest = matrix - shift * np.eye(len(matrix))
    positive = 0
    while len(rest):
        diagonal = np.abs(np.diag(rest))
        i = int(diagonal.argmax())
        off = np.abs(rest - np.diag(np.diag(rest)))
        p, q = np.unravel_index(off.argmax(), off.shape)
        if off[p, q] == diagonal[i] == 0:
            break
        if diagonal[i] >= _ALPHA * off[p, q]:
            chosen = [i]
            positive += bool(rest[i, i] > 0)
        else:
            # A pair of rows whose off-diagonal entry outweighs its diagonal has one eigenvalue of each sign.
            chosen = [p, q]
            positive += 1
        others = np.delete(np.arange(len(rest)), chosen)
        cross = rest[np.ix_(others, chosen)]
        rest = rest[np.ix_(others, others)] - cross @ np.linalg.solve(rest[np.ix_(chosen, chosen)], cross.T)
    return positive


def _refined(matrix: np.ndarray, vector: np.ndarray, shift: float, found: np.ndarray, scale: float) -> tuple[float, np.ndarray]:
    """Rayleigh quotient iteration from ``vector``, kept at right angles to the vectors in ``found``."""
    least = np.inf
    for step in range(50):
        try:
            new = np.linalg.solve(matrix - shift * np.eye(len(matrix)), vector)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
            new = np.linalg.solve(matrix - (shift + 4e-16 * scale) * np.eye(len(matrix)), vector)
        new /= np.abs(new).max()
        for _ in range(2):
            new -= found.T @ (found @ new)
        new /= np.linalg.norm(new)
        value = float(new @ matrix @ new)
        residual = float(np.linalg.norm(matrix @ new - value * new))
        if residual >= least and step > 3:
            break
        least, vector = min(least, residual), new
        # The first steps keep their shift, so that they turn to the eigenvalue in the interval.
        shift = value if step > 1 else shift
    return float(vector @ matrix @ vector), vector


def leading_eigenpairs(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` largest eigenvalues in falling order and their unit vectors, one to a row.

    Equal eigenvalues get vectors at right angles.  Each vector's largest entry is positive, so equal
    input gives equal output.  A failed certificate is an error.
    """
    size = len(matrix)
    scale = float(np.abs(matrix).sum(axis=1).max(initial=0.0)) or 1.0
    close = 1e-13 * scale * max(size, 8)
    values, vectors = [], np.empty((0, size))
    known = {scale * 1.001: 0, -scale * 1.001: size}

    def above(shift: float) -> int:
        if shift not in known:
            known[shift] = count_above(matrix, shift)
        return known[shift]

    for number in range(1, min(most, size) + 1):
        low, high = max(s for s, n in known.items() if n >= number), min(s for s, n in known.items() if n < number)
        while True:
            alone = above(low) == number and above(high) == number - 1
            if alone or high - low < close:
                start = np.cos(np.arange(1, size + 1) * (number + 0.5))
                value, vector = _refined(matrix, start, (low + high) / 2, vectors, scale)
                if low - close <= value <= high + close or high - low < close:
                    break
            middle = (low + high) / 2
            low, high = (middle, high) if above(middle) >= number else (low, middle)
        if not above(value + close) < number <= above(value - close):
            raise ArithmeticError(f"eigenvalue {number} is not where the counts place it")
        values.append(value)
        vectors = np.vstack([vectors, vector * np.sign(vector[np.abs(vector).argmax()])])
    return np.array(values), vectors
