"""Array representation of a task's sorted groups, for fast vectorized lookups on many columns."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# Row number in the group, whether the row is original (not context), and whether it starts a slice.
POSITION = "_position"
OWN = "_own"
OPENS = "_opens"


class SortedRows:
    """A contiguous sequence of complete groups, or of slices with their context rows."""

    def __init__(self, batches: list[pa.RecordBatch]) -> None:
        self.table = pa.Table.from_batches(batches)
        self.own = self.table[OWN].to_numpy()
        self.group = np.cumsum(self.table[OPENS].to_numpy())
        self._index = np.arange(len(self.table))

    def is_known(self, column: str) -> np.ndarray:
        """Return a boolean mask of the column's non-null rows."""
        return self.table[column].is_valid().to_numpy()

    def numbers(self, column: str) -> np.ndarray:
        """Return a numeric column as an array, with nulls replaced by 0."""
        return self.table[column].fill_null(0).to_numpy()

    def last_known(self, is_valid: np.ndarray) -> np.ndarray:
        """Return the group's last valid index at or before each row, or the row's index if none."""
        return self._in_group(np.maximum.accumulate(self._index * is_valid), is_valid)

    def next_known(self, is_valid: np.ndarray) -> np.ndarray:
        """Return the group's first valid index at or after each row, or the row's index if none."""
        reversed_indices = np.where(is_valid, self._index, len(is_valid) - 1)[::-1]
        return self._in_group(np.minimum.accumulate(reversed_indices)[::-1], is_valid)

    def _in_group(self, indices: np.ndarray, is_valid: np.ndarray) -> np.ndarray:
        return np.where(
            is_valid[indices] & (self.group[indices] == self.group),
            indices,
            self._index,
        )


def rebatch_by_group(batches: Iterable[pa.RecordBatch]) -> Iterator[SortedRows]:
    """Align sorted batches to group boundaries, buffering at most one group and one batch."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        group_starts = np.flatnonzero(batch[OPENS].to_numpy(zero_copy_only=False))
        if len(group_starts) and (buffer or group_starts[-1]):
            yield SortedRows([*buffer, batch.slice(0, group_starts[-1])])
            buffer = [batch.slice(group_starts[-1])]
        elif len(batch):
            buffer.append(batch)
    if buffer:
        yield SortedRows(buffer)
