"""Integer matrix products by Strassen's recursion."""

from __future__ import annotations

import numpy as np

#: Products with a side this short are computed directly.
SHORTEST = 16


def multiply(a: np.ndarray, b: np.ndarray, shortest: int = SHORTEST) -> np.ndarray:
    """The exact product of two int64 matrices, from seven products of their quarters instead of eight.

    Odd sides get a row or column of zeros.  Sums are exact in integers, and a
    result that fits in 64 bits is right even if a sum on the way doesn't.
    """
    rows, inner, columns = *a.shape, b.shape[1]
    if min(rows, inner, columns) <= shortest:
        return a @ b
    a = np.pad(a, ((0, rows % 2), (0, inner % 2)))
    b = np.pad(b, ((0, inner % 2), (0, columns % 2)))
    r, i, c = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:r, :i], a[:r, i:], a[r:, :i], a[r:, i:]
    b11, b12, b21, b22 = b[:i, :c], b[:i, c:], b[i:, :c], b[i:, c:]
    product = np.zeros((2 * r, 2 * c), np.int64)
    top_left, top_right, low_left, low_right = product[:r, :c], product[:r, c:], product[r:, :c], product[r:, c:]
    for left, right, added, taken in (
            (a11 + a22, b11 + b22, (top_left, low_right), ()),
            (a21 + a22, b11, (low_left,), (low_right,)),
            (a11, b12 - b22, (top_right, low_right), ()),
            (a22, b21 - b11, (top_left, low_left), ()),
            (a11 + a12, b22, (top_right,), (top_left,)),
            (a21 - a11, b11 + b12, (low_right,), ()),
            (a12 - a22, b21 + b22, (top_left,), ())):
        part = multiply(left, right, shortest)
        for quarter in added:
            quarter += part
        for quarter in taken:
            quarter -= part
    return product[:rows, :columns]
