"""A compressed sparse row (CSR) matrix with chunked matrix-vector multiplication."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

CELL_DTYPE = np.dtype([("column", np.int32), ("value", np.float32)])
CHUNK_ROWS = 128


@dataclass(frozen=True)
class SparseRows:
    """A CSR matrix with `width` columns. `offsets` delimits the rows in `cells`, which may be memory-mapped."""

    cells: np.ndarray
    offsets: np.ndarray
    width: int

    # Make NumPy defer to `__rmatmul__` for `vector @ matrix`.
    __array_ufunc__ = None

    @property
    def shape(self) -> tuple[int, int]:
        return len(self.offsets) - 1, self.width

    def __matmul__(self, vector: np.ndarray) -> np.ndarray:
        sums = np.zeros(self.shape[0])
        for rows, cells, offsets in self._chunks():
            sums[rows] = np.add.reduceat(
                vector.take(cells["column"]) * cells["value"], offsets[:-1]
            )
        return sums

    def __rmatmul__(self, vector: np.ndarray) -> np.ndarray:
        sums = np.zeros(self.width)
        for rows, cells, offsets in self._chunks():
            sums += np.bincount(
                cells["column"],
                vector[rows].repeat(np.diff(offsets)) * cells["value"],
                self.width,
            )
        return sums

    def _chunks(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the row indices, cells and chunk-relative offsets for each chunk of non-empty rows."""
        nonempty_rows = np.flatnonzero(np.diff(self.offsets))
        for start in range(0, len(nonempty_rows), CHUNK_ROWS):
            rows = nonempty_rows[start : start + CHUNK_ROWS]
            offsets = self.offsets[np.append(rows, rows[-1] + 1)]
            yield rows, self.cells[offsets[0] : offsets[-1]], offsets - offsets[0]
