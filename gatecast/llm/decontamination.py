"""Find benchmark passages in training documents by winnowing (Schleimer, Wilkerson and Aiken, 2003).

In each window of ``w`` consecutive word ``k``-gram hashes, the minimum is selected as a fingerprint. Two
texts that share ``k + w - 1`` consecutive words select the same fingerprint at the same offset in that
passage, so joining on fingerprints has no false negatives. Each candidate match is then verified by
extending it word by word in both directions, so there are no false positives.
Implemented entirely with native Spark expressions.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatecast.llm.arrays import (
    SPANS_TYPE,
    ascii_lower,
    total_span_length,
    empty,
    indices,
    bind_once,
    merge_spans,
    span,
)
from gatecast.llm.rows import attach, text_or_empty, apply_preserving_schema
from gatecast.operators.joins import Lookup
from gatecast.session import checkpoint_rows

# ASCII letters and digits, and all non-ASCII characters.
WORD_PATTERN = r"[a-zA-Z0-9\x{80}-\x{10FFFF}]+"


def find_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, min_words: int = 10
) -> DataFrame:
    """Flag passages that match at least ``min_words`` consecutive words of a ``benchmark`` item (item_id, text).

    Shorter items must match in full. Words are matches of ``WORD_PATTERN`` after ASCII lowercasing. Adds
    ``n_words``, ``hit_spans`` (word positions), ``n_hit``, ``item_ids`` (sorted) and ``contaminated``.

    Null and empty texts, on either side, have no words and never match. Each row is evaluated on its own
    text, even if its ``doc_id`` is null or duplicated. Item ids are deduplicated, and an item with a null
    id still flags words but is omitted from ``item_ids``. An empty benchmark flags nothing.
    """
    if min_words < 1:
        raise ValueError("min_words must be positive")
    empty_item_ids = empty(
        f"array<{benchmark.schema['item_id'].dataType.simpleString()}>"
    )

    def build_output_columns(match: Column) -> dict[str, Column]:
        return {
            "n_words": F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast(
                "bigint"
            ),
            "hit_spans": F.coalesce(match["spans"], empty(SPANS_TYPE)),
            "n_hit": F.zeroifnull(total_span_length(match["spans"])),
            "item_ids": F.coalesce(match["item_ids"], empty_item_ids),
            "contaminated": match.isNotNull(),
        }

    return attach(
        docs,
        _row_key(),
        _match_passages(docs, benchmark, min_words),
        build_output_columns,
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, min_words: int = 10
) -> DataFrame:
    """Drop the rows flagged by :func:`find_benchmark_passages` and return the rest unchanged."""
    return apply_preserving_schema(
        docs,
        lambda df: find_benchmark_passages(df, benchmark, min_words).where(
            "NOT contaminated"
        ),
    )


def _row_key() -> Column:
    return F.struct(
        F.col("doc_id").alias("doc_id"), F.xxhash64(text_or_empty()).alias("text_hash")
    )


def _tokenize_words() -> Column:
    return F.regexp_extract_all(ascii_lower(text_or_empty()), F.lit(WORD_PATTERN), 0)


def _match_passages(docs: DataFrame, benchmark: DataFrame, min_words: int) -> Lookup:
    """Return a lookup of the merged ``spans`` and the ``item_ids`` for each row with a match."""
    item_fingerprints, thresholds = _build_benchmark_fingerprints(benchmark, min_words)
    texts = docs.select(_row_key().alias("row"), "text")
    doc_fingerprints = winnow(texts, ["row"], _tokenize_words(), thresholds)
    hits = Lookup.of_stored(item_fingerprints.select("fingerprint")).attach(
        doc_fingerprints, ["fingerprint"], "left_semi"
    )
    hits_by_row = Lookup.of(
        hits.groupBy("row").agg(
            F.collect_set(F.struct("fingerprint", "at")).alias("hits")
        )
    )

    def build_seeds(words: Column) -> Column:
        def add_context(hit: Column) -> Column:
            return F.struct(
                hit["fingerprint"],
                hit["at"],
                *_context_words(words, hit["at"], min_words),
            )

        return F.transform("hits", add_context)

    # Re-tokenize only the few texts that have a fingerprint hit.
    candidate_docs = hits_by_row.attach(texts, ["row"], "inner", salt_by=())
    seeds = candidate_docs.select(
        "row", F.inline(bind_once(_tokenize_words(), build_seeds))
    )
    candidate_pairs = Lookup.of_stored(item_fingerprints).attach(
        seeds, ["fingerprint"], "inner"
    )
    start = F.col("at") - _common_prefix_length(F.col("before"), F.col("item_before"))
    end = F.col("at") + _common_prefix_length(F.col("after"), F.col("item_after"))
    matches = (
        candidate_pairs.where(end - start >= F.col("needed"))
        .groupBy("row")
        .agg(
            F.collect_set(span(start, end)).alias("spans"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
    )
    return Lookup.of(matches.withColumn("spans", merge_spans(F.col("spans"))))


def _build_benchmark_fingerprints(
    benchmark: DataFrame, min_words: int
) -> tuple[DataFrame, list[int]]:
    """Return the item fingerprints with their context words, and the guarantee thresholds used.

    An item shorter than ``min_words`` uses its length rounded down to a power of two as its threshold.
    Documents therefore need only a few extra fingerprint sets, and none if there are no short items.
    """
    words = F.col("words")
    required_words = F.least(F.size("words"), F.lit(min_words))
    lengths = [1 << power for power in range(min_words.bit_length())] + [min_words]
    item_threshold = F.array_max(
        F.filter(F.lit(lengths), lambda length: length <= required_words)
    )
    items = benchmark.select("item_id", _tokenize_words().alias("words")).where(
        F.size("words") > 0
    )
    items = items.withColumns({"needed": required_words, "guarantee": item_threshold})
    thresholds = sorted(
        row[0] for row in items.select("guarantee").distinct().collect()
    ) or [min_words]

    fingerprint_dfs = [
        winnow(items.where(F.col("guarantee") == t), items.columns, words, [t])
        for t in thresholds
    ]
    before, after = _context_words(words, F.col("at"), min_words)
    item_fingerprints = reduce(DataFrame.union, fingerprint_dfs).select(
        "item_id",
        "needed",
        "fingerprint",
        before.alias("item_before"),
        after.alias("item_after"),
    )
    return checkpoint_rows(item_fingerprints.distinct()), thresholds


def winnow(
    df: DataFrame, keep_cols: Sequence[str], words: Column, thresholds: Sequence[int]
) -> DataFrame:
    """Select a ``fingerprint`` and its position ``at`` from every ``t`` consecutive words, for each threshold ``t``.

    Windows are exploded into rows because codegen finds the leftmost minimum several times faster than
    a higher-order array function. A window that selects the same position as the previous one is dropped.
    """
    window_sizes = {
        f"grams_{threshold}": threshold // 3 + 1 for threshold in thresholds
    }
    hashed = df.select(
        *keep_cols, F.transform(words, lambda word: F.xxhash64(word)).alias("hashes")
    )
    ngrams = {
        name: _ngram_hashes(F.col("hashes"), threshold - window_size + 1)
        for threshold, (name, window_size) in zip(thresholds, window_sizes.items())
    }
    gram_cols = [f"gram_{offset}" for offset in range(max(window_sizes.values()))]

    def build_windows(name: str, window_size: int) -> Column:
        count = F.greatest(F.size(name) - window_size + 1, F.lit(0))
        previous = F.slice(F.concat(F.array(F.lit(None)), name), 1, count)
        shifted = [
            F.slice(name, i + 1, count if i < window_size else 0)
            for i in range(len(gram_cols))
        ]
        return F.arrays_zip(indices(count), previous, *shifted)

    windows = F.inline(
        F.concat(*map(build_windows, window_sizes, window_sizes.values()))
    ).alias("start", "passed", *gram_cols)
    min_hash = F.least(*gram_cols, F.lit(None))
    offset = F.coalesce(
        *[F.when(F.col(name) == min_hash, i) for i, name in enumerate(gram_cols)]
    )
    last_offset = F.coalesce(
        *[
            F.when(F.isnotnull(name), i)
            for i, name in reversed(list(enumerate(gram_cols)))
        ]
    )
    return (
        hashed.withColumns(ngrams)
        .select(*keep_cols, windows)
        .where(
            F.isnull("passed") | (F.col("passed") <= min_hash) | (offset == last_offset)
        )
        .select(
            *keep_cols,
            min_hash.alias("fingerprint"),
            (F.col("start") + offset).alias("at"),
        )
    )


def _ngram_hashes(hashes: Column, length: int) -> Column:
    """Hash each n-gram of ``length`` words by recursively combining its two (possibly overlapping) halves."""
    if length == 1:
        return hashes

    def combine_halves(half_hashes: Column) -> Column:
        count = F.greatest(F.size(half_hashes) - length // 2, F.lit(0))
        left = F.slice(half_hashes, 1, count)
        right = F.slice(half_hashes, length // 2 + 1, count)
        return F.zip_with(left, right, lambda x, y: F.xxhash64(x, y))

    return bind_once(_ngram_hashes(hashes, length - length // 2), combine_halves)


def _context_words(
    words: Column, position: Column, context_size: int
) -> tuple[Column, Column]:
    """Return the words ``before`` a position (nearest first) and ``after`` it (including the position itself)."""
    n_before = F.least(position, F.lit(context_size - 1))
    before = F.reverse(F.slice(words, position - n_before + 1, n_before))
    after = F.slice(words, position + 1, context_size)
    return before.alias("before"), after.alias("after")


def _common_prefix_length(left: Column, right: Column) -> Column:
    is_equal = F.zip_with(left, right, lambda x, y: x.eqNullSafe(y))
    return F.array_position(F.array_append(is_equal, False), False).cast("int") - 1
