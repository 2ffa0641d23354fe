"""Find the hashed windows of each text that also occur in another text.

A corpus has about as many windows as words, and shuffling one row per window would move three times
the size of the text. Occurrences are therefore encoded as narrow integer arrays, packed into one row
per batch and bucket. They are shuffled twice: first by key to find matches, then, if they may have
any, by text for downstream processing.

Each batch is compared locally first and sends only one occurrence of each key to that key's bucket. The
other occurrences are salted by text, so even a passage that appears in every text causes no task skew.

A large corpus has more buckets than a batch has windows, which would leave one window per row. Its rows
are therefore first shuffled to a *route*, a group of buckets, where rows from many batches are repacked.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from gatecast.llm.batches import (
    to_binary_array,
    from_binary_array,
    combine_hashes,
    release_memory,
    find_run_boundaries,
)
from gatecast.llm.copies import DistinctTexts
from gatecast.shipping import ship_package

BLOCK_SCHEMA = "bucket int, n bigint, keys binary, texts binary, places binary"

# SHARED: the key occurs in another text. LATER: it occurs in a lower-numbered text.
# SALTED: the occurrence is partitioned by text, while another one from its batch represents the key.
SHARED = np.uint8(1)
LATER = np.uint8(2)
SALTED = np.uint8(4)
_FLAG_BITS = 3

BUCKET_OCCURRENCES = 750_000
# At this many routes, each row still holds about twenty of a batch's windows.
MOST_ROUTES = 1 << 14
# Only used to choose the number of buckets before the words have been counted.
_BYTES_PER_WORD = 6
_MIN_WORDS_PER_TASK = 50_000


@dataclass(frozen=True)
class Occurrences:
    """Parallel arrays holding each window's key, text number, position in the text, and flags."""

    key: np.ndarray
    text: np.ndarray
    place: np.ndarray
    flags: np.ndarray

    @classmethod
    def of(cls, key: np.ndarray, text: np.ndarray, position: np.ndarray) -> Occurrences:
        return cls(key, text, position, np.zeros(len(key), np.uint8))

    def __len__(self) -> int:
        return len(self.key)

    def __getitem__(self, rows: np.ndarray) -> Occurrences:
        return Occurrences(
            self.key[rows], self.text[rows], self.place[rows], self.flags[rows]
        )

    def having(self, flags: np.uint8) -> Occurrences:
        return self[np.flatnonzero(self.flags & flags)]

    def compare(self) -> np.ndarray:
        """Set ``SHARED`` and ``LATER`` in place; return the index of one occurrence per key, from its earliest text."""
        order = np.argsort(self.key)
        bounds = find_run_boundaries(self.key[order])
        starts = bounds[:-1]
        sizes = np.diff(bounds)
        text = self.text[order]
        is_later = text > np.repeat(np.minimum.reduceat(text, starts), sizes)
        is_shared = np.repeat(np.logical_or.reduceat(is_later, starts), sizes)
        self.flags[order] |= SHARED * is_shared | LATER * is_later
        return np.minimum.reduceat(np.where(is_later, len(self), order), starts)

    def inform_salted(self) -> None:
        """Propagate flags, by bitwise OR, across all occurrences with the same key and text."""
        pair_hashes = combine_hashes(self.key, self.text.astype(np.uint64))
        order = np.argsort(pair_hashes)
        bounds = find_run_boundaries(pair_hashes[order])
        merged_flags = np.bitwise_or.reduceat(self.flags[order], bounds[:-1])
        self.flags[order] = np.repeat(merged_flags, np.diff(bounds))


_PartitionFn = Callable[[Occurrences], np.ndarray]
_StepFn = Callable[[Occurrences], pa.Table]


@dataclass(frozen=True)
class WindowComparison:
    """A corpus-wide window comparison, defined by its bucket count, field byte widths and buckets per route."""

    buckets: int
    key_bytes: int
    text_bytes: int
    place_bytes: int
    route_buckets: int = 1

    @classmethod
    def among(
        cls,
        corpus: DistinctTexts,
        places: int,
        n_occurrences: int | None = None,
        key_bytes: int = 8,
    ) -> WindowComparison:
        """Size a comparison for positions below ``places`` and ``n_occurrences`` (default: one per word)."""
        # A UDF only sees the archives that were added before it was defined.
        ship_package(corpus.docs.sparkSession)
        n_expected = (
            corpus.total_bytes / _BYTES_PER_WORD
            if n_occurrences is None
            else n_occurrences
        )
        cores = corpus.docs.sparkSession.sparkContext.defaultParallelism
        buckets = math.ceil(
            max(
                1,
                n_expected / BUCKET_OCCURRENCES,
                min(cores, n_expected / _MIN_WORDS_PER_TASK),
            )
        )
        widths = key_bytes, _byte_width(corpus.count), _byte_width(places << _FLAG_BITS)
        return cls(buckets, *widths, route_buckets=math.ceil(buckets / MOST_ROUTES))

    def blocks(self, occurrences: Occurrences) -> pa.RecordBatch:
        """Pack a batch's occurrences into ``BLOCK_SCHEMA`` rows. A text must not be split across batches."""
        occurrences = Occurrences.of(
            occurrences.key >> np.uint64(64 - 8 * self.key_bytes),
            occurrences.text,
            occurrences.place,
        )
        representatives = occurrences.compare()
        occurrences.flags[:] |= SALTED
        occurrences.flags[representatives] ^= SALTED
        return self._send(occurrences, self._meeting_bucket)

    def notes(self, metadata: Occurrences) -> pa.RecordBatch:
        """Pack numbers, stored as keys, into ``BLOCK_SCHEMA`` rows flagged as shared so they reach their texts."""
        metadata.flags[:] = SHARED | SALTED
        return self._send(metadata, self._meeting_bucket)

    def meet(self, blocks: DataFrame) -> DataFrame:
        """Shuffle and compare occurrences by key, keeping the possibly shared ones for :meth:`shared`."""

        def compare(occurrences: Occurrences) -> pa.Table:
            occurrences.compare()
            return pa.Table.from_batches(
                [self._send(occurrences.having(SHARED | SALTED), self._text_bucket)]
            )

        return self._deliver(blocks, self._meeting_bucket, compare, BLOCK_SCHEMA)

    def shared(self, compared: DataFrame, func: _StepFn, schema: str) -> DataFrame:
        """Apply ``func`` to the occurrences whose key is also in another text. No text is split across calls."""

        def process_shared(occurrences: Occurrences) -> pa.Table:
            occurrences.inform_salted()
            return func(occurrences.having(SHARED))

        return self._deliver(compared, self._text_bucket, process_shared, schema)

    def _text_bucket(self, occurrences: Occurrences) -> np.ndarray:
        return occurrences.text % self.buckets

    def _meeting_bucket(self, occurrences: Occurrences) -> np.ndarray:
        key_bucket = (occurrences.key % np.uint64(self.buckets)).view(np.int64)
        return np.where(
            occurrences.flags & SALTED, self._text_bucket(occurrences), key_bucket
        )

    def _send(
        self, occurrences: Occurrences, partitioner: _PartitionFn
    ) -> pa.RecordBatch:
        return self._pack(occurrences, partitioner(occurrences) // self.route_buckets)

    def _deliver(
        self, blocks: DataFrame, partitioner: _PartitionFn, func: _StepFn, schema: str
    ) -> DataFrame:
        """Shuffle the blocks to their buckets and apply ``func`` to each bucket's occurrences."""

        def repack(occurrences: Occurrences) -> pa.Table:
            return pa.Table.from_batches(
                [self._pack(occurrences, partitioner(occurrences))]
            )

        if self.route_buckets > 1:
            # Repack each route in shards that are no larger than a bucket.
            shard = F.pmod(
                F.xxhash64("keys", "texts", "places"), self.route_buckets
            ).alias("share")
            blocks = self._for_each(
                blocks.groupBy("bucket", shard), repack, BLOCK_SCHEMA
            )
        return self._for_each(blocks.groupBy("bucket"), func, schema)

    def _for_each(self, groups: GroupedData, func: _StepFn, schema: str) -> DataFrame:
        def process_group(rows: pa.Table) -> pa.Table:
            result = func(self._unpack(rows))
            release_memory()
            return result

        return groups.applyInArrow(process_group, schema)

    def _pack(self, occurrences: Occurrences, bucket: np.ndarray) -> pa.RecordBatch:
        order = np.argsort(
            bucket.astype(np.min_scalar_type(self.buckets)), kind="stable"
        )
        occurrences = occurrences[order]
        bucket = bucket[order]
        bounds = find_run_boundaries(bucket)

        def pack_ints(values: np.ndarray, width: int) -> pa.Array:
            return to_binary_array(
                values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width],
                bounds * width,
            )

        return pa.record_batch(
            {
                "bucket": bucket[bounds[:-1]].astype(np.int32),
                "n": np.diff(bounds),
                "keys": pack_ints(occurrences.key, self.key_bytes),
                "texts": pack_ints(occurrences.text, self.text_bytes),
                "places": pack_ints(
                    occurrences.place << _FLAG_BITS | occurrences.flags,
                    self.place_bytes,
                ),
            }
        )

    def _unpack(self, rows: pa.Table) -> Occurrences:
        def unpack_ints(name: str, width: int, dtype: str) -> np.ndarray:
            data = from_binary_array(rows.column(name).combine_chunks())[0].reshape(
                -1, width
            )
            padded = np.zeros((len(data), 8), np.uint8)
            padded[:, :width] = data
            return padded.view(dtype).ravel()

        key = unpack_ints("keys", self.key_bytes, "<u8")
        text = unpack_ints("texts", self.text_bytes, "<i8")
        position, flags = np.divmod(
            unpack_ints("places", self.place_bytes, "<i8"), 1 << _FLAG_BITS
        )
        return Occurrences(key, text, position, flags.astype(np.uint8))


def _byte_width(max_value: int) -> int:
    return max(1, math.ceil(max_value.bit_length() / 8))
