"""Helpers for vectorized UDFs that process batches of strings or lists as flat NumPy arrays."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Maximum chunk size, in text bytes or list elements. A larger row gets its own chunk and is never split.
PIECE_SIZE = 2 * 1024 * 1024

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


@dataclass(frozen=True)
class Ragged:
    """A ragged array of variable-length rows: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> "Ragged":
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_bytes(cls, texts: pa.Array) -> "Ragged":
        """Build a ragged byte array from an Arrow string or binary array, which must not contain nulls."""
        offsets = _offsets(texts)
        data = texts.buffers()[2] or b""
        return cls(
            np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def stacked(cls, parts: Sequence["Ragged"]) -> "Ragged":
        """Stack the rows of one or more ragged arrays, preserving order."""
        values = [part.values for part in parts]
        lengths = [part.lengths for part in parts]
        return cls.of_lengths(np.concatenate(values), np.concatenate(lengths))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self):
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    @property
    def places(self) -> np.ndarray:
        """The position of each value within its row."""
        return np.arange(len(self.values)) - np.repeat(self.offsets[:-1], self.lengths)

    @property
    def remaining(self) -> np.ndarray:
        """The number of values from each value to the end of its row, inclusive."""
        return np.repeat(self.offsets[1:], self.lengths) - np.arange(len(self.values))

    def holding(self, values: np.ndarray) -> "Ragged":
        """Return a ragged array with the same offsets and the given values."""
        return Ragged(values, self.offsets)

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter values by a boolean mask, keeping every row."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def take(self, row_indices: np.ndarray) -> "Ragged":
        selected = pa.LargeListArray.from_arrays(self.offsets, self.values).take(
            row_indices
        )
        return Ragged(selected.values.to_numpy(), selected.offsets.to_numpy())

    def joined(self, groups: "Ragged") -> "Ragged":
        """Gather and concatenate the rows for each list of row indices in ``groups``."""
        selected = self.take(groups.values)
        return Ragged(selected.values, selected.offsets[groups.offsets])

    def reduce(self, ufunc: np.ufunc = np.add, dtype: type | None = None) -> np.ndarray:
        """Reduce each row with ``ufunc``, returning 0 for empty rows."""
        nonempty_rows = np.flatnonzero(self.lengths)
        reduced = ufunc.reduceat(self.values, self.offsets[nonempty_rows], dtype=dtype)
        result = np.zeros((len(self), *reduced.shape[1:]), reduced.dtype)
        result[nonempty_rows] = reduced
        return result

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)


def sanitize_text(text: Column | str = "text") -> Column:
    """Prepare text for batch UDFs by replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def make_batch_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to size-bounded chunks of strings or lists, which must be non-null."""

    def apply_in_chunks(rows: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(rows[chunk]) for chunk in pieces(rows)])

    limit_batch_bytes(SparkSession.active())
    return F.arrow_udf(apply_in_chunks, return_type)


def limit_batch_bytes(spark: SparkSession) -> None:
    """Limit Arrow batches to about one chunk, unless already configured. Spark's default is tuned for short rows."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, PIECE_SIZE * 7 // 8)


def pieces(rows: pa.Array) -> Iterator[slice]:
    """Yield row slices of a string or list array, each totalling at most ``PIECE_SIZE`` or holding one larger row."""
    offsets, start = _offsets(rows), 0
    while start < len(rows):
        end = max(
            int(np.searchsorted(offsets, offsets[start] + PIECE_SIZE, "right")) - 1,
            start + 1,
        )
        yield slice(start, end)
        start = end


def _offsets(rows: pa.Array) -> np.ndarray:
    is_large = pa.types.is_large_list(rows.type) or rows.type in (
        pa.large_string(),
        pa.large_binary(),
    )
    raw_offsets = np.frombuffer(
        rows.buffers()[1],
        np.int64 if is_large else np.int32,
        rows.offset + len(rows) + 1,
    )
    return raw_offsets[rows.offset :].astype(np.int64)
