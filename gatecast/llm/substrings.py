"""Remove passages that already occur in an earlier document, using level-wise prefix doubling.

A window can only repeat if every shorter window inside it does, so only short windows are compared
across the whole corpus. Repeated windows are combined with their neighbours into windows of twice the
length, keyed by the hashes of their two halves (Karp, Miller and Rosenberg, 1972), until no candidates
remain. Only the first level reads the texts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import zip_longest

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatecast.llm.arrays import (
    SPANS_TYPE,
    total_span_length,
    empty,
    complement_spans,
    bind_once,
    span,
)
from gatecast.llm.batches import (
    TokenizedTexts,
    combine_hashes,
    find_run_boundaries,
    split_batches,
)
from gatecast.llm.copies import DistinctTexts
from gatecast.llm.rows import text_or_empty
from gatecast.llm.sharing import BLOCK_SCHEMA, LATER, WindowComparison, Occurrences
from gatecast.operators.joins import Lookup
from gatecast.sources.staging import Staging

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Any run of ASCII whitespace other than a single space.
_IRREGULAR_WHITESPACE = r"\s(?:\s+|(?<! ))"

_INITIAL_WINDOW_LENGTH = 4
# The first level is by far the largest, so it uses shorter keys. Later levels filter out its hash collisions.
_INITIAL_KEY_BYTES = 6
_LEVEL_SCHEMA = f"{BLOCK_SCHEMA}, number bigint, length int, spans {SPANS_TYPE}"


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 13, max_words: int | None = None
) -> DataFrame:
    """Remove every run of ``min_words`` words that also occurs in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared verbatim, against the original input. Adds ``n_words``,
    ``removed_spans`` (word positions), ``n_removed``, ``kept_text`` (preserving the whitespace after each
    kept word) and ``longest_repeat``: the largest tested window length shared with an earlier document,
    which is more than half the length of the longest such passage, or 0 if there is none. ``max_words``
    stops the doubling early and affects only that column.

    Null and empty texts have no words and are unchanged. Repeats within a document are kept. Duplicate
    rows get the same result and are not deduplicated against each other. Rows with a null id sort last,
    and different texts with the same id are ordered by digest. Windows are compared by hash.
    """
    if min_words < 1 or (max_words is not None and max_words < min_words):
        raise ValueError("Need 1 <= min_words <= max_words")
    corpus = DistinctTexts.of(docs)
    lengths = _window_lengths(
        min_words, max_words or max(min_words, _max_word_count(corpus))
    )
    repeats = corpus.attach(
        _find_repeated_spans(corpus, lengths, min_words),
        lambda match: {"removed_spans": match},
    )

    n_words = F.col("n_words")
    removed = F.col("removed_spans")
    is_duplicate = (
        removed.isNotNull()
        & ~F.col("doc_id").eqNullSafe(removed["first_doc"])
        & (n_words >= min_words)
    )
    full_span = F.array(span(F.lit(0), n_words.cast("int")))
    max_window_length = F.array_max(
        F.filter(F.lit(lengths), lambda length: length <= n_words)
    )
    return (
        repeats.withColumn(
            "n_words", bind_once(normalize_whitespace(text_or_empty()), _count_words)
        )
        .withColumns(
            {
                "longest_repeat": F.when(is_duplicate, max_window_length).otherwise(
                    F.zeroifnull(removed["length"])
                ),
                "removed_spans": F.when(is_duplicate, full_span).otherwise(
                    F.coalesce(removed["spans"], empty(SPANS_TYPE))
                ),
            }
        )
        .withColumns(
            {
                "n_removed": total_span_length(removed),
                "kept_text": _remove_spans(F.col("text").cast("string"), removed),
            }
        )
    )


def normalize_whitespace(text: Column) -> Column:
    """Collapse whitespace runs to single spaces and trim, without allocating an object per word."""
    return F.trim(F.regexp_replace(text, _IRREGULAR_WHITESPACE, " "))


def _count_words(normalized_text: Column) -> Column:
    n_spaces = F.octet_length(normalized_text) - F.octet_length(
        F.replace(normalized_text, F.lit(" "))
    )
    return F.when(normalized_text == "", 0).otherwise(n_spaces + 1).cast("bigint")


def _max_word_count(corpus: DistinctTexts) -> int:
    return corpus.longest_bytes // 2 + 1


def _window_lengths(min_words: int, max_words: int) -> list[int]:
    """Return doubling window lengths, with one shorter step to include ``min_words``: 4, 8, 13, 26, 52, ..."""
    lengths = [min(_INITIAL_WINDOW_LENGTH, min_words)]
    while lengths[-1] < min_words:
        lengths.append(min(2 * lengths[-1], min_words))
    while 2 * lengths[-1] <= max_words:
        lengths.append(2 * lengths[-1])
    return lengths


def _find_repeated_spans(
    corpus: DistinctTexts, lengths: Sequence[int], min_words: int
) -> Lookup:
    """Build a lookup from text ``digest`` to ``first_doc`` and the ``spans`` and maximum ``length`` of its repeats."""
    max_positions = _max_word_count(corpus)
    comparison = WindowComparison.among(
        corpus,
        max_positions,
        key_bytes=_INITIAL_KEY_BYTES if min_words > lengths[0] else 8,
    )
    candidates = _build_initial_windows(corpus, lengths[0], comparison)
    n_candidates = previous = None
    with Staging(corpus.docs.sparkSession) as staging:
        for length, next_length in zip_longest(lengths, lengths[1:]):
            level = _WindowLevel(
                length,
                next_length,
                min_words,
                WindowComparison.among(corpus, max_positions, n_candidates),
            )
            level_output = comparison.shared(
                comparison.meet(candidates), level.advance, _LEVEL_SCHEMA
            )
            if previous is None:
                staged = staging.write(level_output)
            else:
                staged = staging.write(
                    level_output.unionByName(previous.where("number IS NOT NULL"))
                )
                staging.discard(previous)
            previous, comparison = staged, level.following
            candidates = staged.where("bucket IS NOT NULL").drop(
                "number", "length", "spans"
            )
            n_candidates = staged.agg(F.sum("n")).first()[0]
            if not n_candidates:
                break
        findings_by_text = staged.where("number IS NOT NULL").groupBy("number")
        repeats = findings_by_text.agg(
            F.max("length").alias("length"), F.first("spans", True).alias("spans")
        )
        texts = corpus.index.join(repeats, "number", "left").where(
            "copies > 1 OR length IS NOT NULL"
        )
        return Lookup.of(texts.select("digest", "first_doc", "spans", "length"))


def _build_initial_windows(
    corpus: DistinctTexts, length: int, comparison: WindowComparison
) -> DataFrame:
    def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = TokenizedTexts.of(batch.column("text"))
            text_numbers = batch.column("number").to_numpy()[words.rows]
            occurrences = Occurrences.of(
                words.window_hashes(length), text_numbers, words.places
            )
            yield comparison.blocks(occurrences[words.remaining >= length])

    return corpus.texts().mapInArrow(hash_windows, BLOCK_SCHEMA)


@dataclass(frozen=True)
class _WindowLevel:
    """Converts the repeated windows of one length into findings and candidates for the next level."""

    length: int
    longer: int | None
    min_words: int
    following: WindowComparison

    def advance(self, repeated: Occurrences) -> pa.Table:
        repeated = repeated[np.lexsort((repeated.place, repeated.text))]
        candidates = pa.Table.from_batches(
            [self.following.blocks(self._extend(repeated))]
        )
        return pa.concat_tables(
            [candidates, self._findings(repeated)], promote_options="default"
        )

    def _extend(self, repeated: Occurrences) -> Occurrences:
        """Return the next level's windows whose sub-windows of the current length all repeat."""
        step = self.longer - self.length if self.longer else len(repeated)
        idx = np.arange(len(repeated) - step)
        key = repeated.key
        text = repeated.text
        position = repeated.place
        idx = idx[
            (text[idx] == text[idx + step])
            & (position[idx] + step == position[idx + step])
        ]
        return Occurrences.of(
            combine_hashes(key[idx], key[idx + step]), text[idx], position[idx]
        )

    def _findings(self, repeated: Occurrences) -> pa.Table:
        """Return the texts that repeat an earlier text at this length, with spans only at ``min_words``."""
        duplicates = repeated.having(LATER * (self.length >= self.min_words))
        is_boundary = np.ones(len(duplicates) + 1, bool)
        is_boundary[1:-1] = (np.diff(duplicates.text) != 0) | (
            np.diff(duplicates.place) > self.length
        )
        first_windows = duplicates[is_boundary[:-1]]
        last_windows = duplicates[is_boundary[1:]]
        endpoints = [
            first_windows.place.astype(np.int32),
            (last_windows.place + self.length).astype(np.int32),
        ]
        bounds = find_run_boundaries(first_windows.text)
        spans = pa.ListArray.from_arrays(
            bounds, pa.StructArray.from_arrays(endpoints, ["start", "end"])
        )
        return pa.table(
            {
                "number": first_windows.text[bounds[:-1]],
                "length": np.full(len(spans), self.length, np.int32),
                "spans": (
                    spans
                    if self.length == self.min_words
                    else pa.nulls(len(spans), spans.type)
                ),
            }
        )


def _remove_spans(text: Column, removed_spans: Column) -> Column:
    def join_kept_words(words: Column) -> Column:
        def join_span(kept_span: Column) -> Column:
            return F.array_join(
                F.slice(
                    words, kept_span["start"] + 1, kept_span["end"] - kept_span["start"]
                ),
                "",
            )

        return F.array_join(
            F.transform(complement_spans(removed_spans, F.size(words)), join_span), ""
        )

    words_with_whitespace = F.regexp_extract_all(
        text, F.lit(WORD_PATTERN + r"[\x20\x09-\x0D]*"), 0
    )
    return F.when(
        F.size(removed_spans) > 0, bind_once(words_with_whitespace, join_kept_words)
    ).otherwise(text)
