"""Arrow and NumPy helpers for operators that process batches of text on executors."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gatecast.shipping import ship_package

# Processing a slice uses roughly 20x its size in memory.
SLICE_BYTES = 2 << 20

# The SplitMix64 multipliers, and 2 ** 64 divided by the golden ratio.
_HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``SLICE_BYTES`` of ``text`` each."""
    for batch in batches:
        sizes = pc.binary_length(batch.column("text")).fill_null(0).to_numpy()
        bounds = find_run_boundaries(np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES)
        for start, end in pairwise(bounds):
            yield batch.slice(start, end - start)
        release_memory()


def release_memory() -> None:
    """Release unused memory to the OS. Python workers are reused and would otherwise hold it while idle."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_texts(
    docs: DataFrame, compute: Callable[[pa.Array], Sequence[pa.Array]], schema: str
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to each batch of texts, with nulls as empty strings."""
    ship_package(docs.sparkSession)
    result_schema = StructType.fromDDL(schema)
    # Alias columns by position to support arbitrary names, and serialize the text column only once.
    aliases = [
        "text" if name.lower() == "text" else f"_{i}"
        for i, name in enumerate(docs.columns)
    ]
    passthrough = {
        alias: name
        for alias, name in zip(aliases, docs.columns)
        if name.lower() not in result_schema.names
    }
    input_df = (
        docs.toDF(*aliases)
        .select(*passthrough)
        .withColumn("text", F.col("text").cast("string"))
    )
    output_cols = [*passthrough, *result_schema.names]

    def append_results(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            yield pa.record_batch(
                [*batch.columns, *compute(batch.column("text").fill_null(""))],
                names=output_cols,
            )

    result_df = input_df.mapInArrow(
        append_results, StructType(input_df.schema.fields + result_schema.fields)
    )
    return result_df.toDF(*passthrough.values(), *result_schema.names)


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of texts split on ASCII whitespace, with the words dictionary-encoded against ``vocabulary``.

    The words of text ``i`` are ``codes[bounds[i]:bounds[i + 1]]``.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        tokens = pc.ascii_split_whitespace(texts)
        encoded = tokens.flatten().cast(pa.binary()).dictionary_encode()
        codes = encoded.indices.to_numpy()
        # Drop the empty tokens produced by leading or trailing whitespace.
        non_empty = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[codes]
        return cls(
            encoded.dictionary,
            codes[non_empty],
            offsets(non_empty)[tokens.offsets.to_numpy()],
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @cached_property
    def rows(self) -> np.ndarray:
        """The row index of the text containing each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def places(self) -> np.ndarray:
        """The zero-based position of each word within its text."""
        return np.arange(len(self.codes)) - self.bounds[self.rows]

    @cached_property
    def remaining(self) -> np.ndarray:
        """The number of words from each word (inclusive) to the end of its text."""
        return self.counts[self.rows] - self.places

    def window_hashes(self, length: int) -> np.ndarray:
        """Hash the n-gram of ``length`` words starting at each word, truncated at the end of its text."""
        word_hashes = hash_values(self.vocabulary)[self.codes]
        ngram_hashes = word_hashes.copy()
        for shift in range(1, length):
            ngram_hashes = combine_hashes(
                ngram_hashes, np.roll(word_hashes, -shift) * (self.remaining > shift)
            )
        return ngram_hashes


def hash_values(values: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, values.to_pylist()), np.uint64, len(values)
    )


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two arrays element-wise into order-sensitive 64-bit hashes."""
    mixed = left * _GOLDEN_RATIO_64 + right
    for multiplier in _HASH_MULTIPLIERS:
        mixed ^= mixed >> np.uint64(30)
        mixed *= multiplier
    mixed ^= mixed >> np.uint64(31)
    return mixed


def offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of ``sizes`` with a leading 0."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def find_run_boundaries(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by the end of the last run."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by slicing the bytes of ``data`` at the offsets in ``bounds``."""
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int64)),
        pa.py_buffer(data.tobytes()),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def from_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of an Arrow binary array. Inverse of :func:`to_binary_array`."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    bounds = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )
