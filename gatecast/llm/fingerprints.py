"""Weighted MinHash fingerprints by improved consistent weighted sampling (Ioffe, 2010), as Spark expressions.

A text is a bag of terms weighted by term frequency. For each sample, a term of weight S draws r and c
from Gamma(2, 1) and b uniformly, all seeded by the term's hash, and gets the hash value

    c / exp(r * (t - b + 1)),  where t = floor(ln(S) / r + b).

The minimum value identifies a term and a step t. The probability that two texts have the same minimum is
exactly their generalised Jaccard similarity: the sum of the minimum weights over the sum of the maximum weights.

Since b splits r into two independent exponentials, r * b = -ln(u) and r * (1 - b) = -ln(v) for uniform u
and v. The value is then c * v * (u * v) ** t, with t = 0 whenever S * v < 1, which avoids most logarithms.
Pruning avoids most of the rest: the value of the text's most frequent term is an upper bound on the minimum,
so any term whose lower bound exceeds it is skipped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatecast.llm.arrays import ascii_lower, indices, bind_once
from gatecast.llm.rows import text_or_empty

_HEX_DIGITS = 4


def fingerprint_texts(
    docs: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    samples: int = 64,
    term_words: int = 1,
) -> DataFrame:
    """Return the ``keys`` and the ``fingerprint`` of each text, with four hexadecimal digits per sample.

    A term is a shingle of ``term_words`` words, or the whole text if it is shorter. Texts are ASCII-lowercased
    and split on ASCII whitespace. Identical texts have identical fingerprints, and all null and blank texts
    share one fingerprint. Keys may be null. Rows are deduplicated on keys and text, so rows with the same
    keys but different texts stay separate. Other columns are dropped. Only aggregated samples are shuffled.
    """
    if samples < 1 or term_words < 1:
        raise ValueError("samples and term_words must be positive")
    key_cols = [f"key_{i}" for i in range(len(keys))]
    hashed = docs.select(
        *keys,
        F.xxhash64(text_or_empty()),
        _sorted_term_hashes(text_or_empty(), term_words),
    )
    hashed = hashed.toDF(*key_cols, "text_hash", "terms")
    term_counts = hashed.withColumn(
        "terms", _term_frequencies(F.col("terms"))
    ).withColumn("heaviest", F.array_max("terms"))
    upper_bounds = F.expr(
        f"transform(sequence(0, {samples - 1}), sample -> {_WeightedMinHashSql('sample', 'heaviest.').exact()})"
    )
    with_bounds = term_counts.select(
        *key_cols, "text_hash", upper_bounds.alias("ceilings"), "terms"
    )
    weighted_terms = with_bounds.select(
        *key_cols, "text_hash", "ceilings", F.inline_outer("terms")
    )

    sample_cols = [f"bid_{sample}" for sample in range(samples)]
    min_aggs = [
        F.min(F.expr(_WeightedMinHashSql(i).up_to(f"ceilings[{i}]"))).alias(name)
        for i, name in enumerate(sample_cols)
    ]

    def hash_to_hex(value: Column) -> Column:
        return F.lpad(
            F.hex(F.pmod(F.xxhash64(value), 16**_HEX_DIGITS)), _HEX_DIGITS, "0"
        )

    fingerprint = F.lower(
        F.array_join(F.transform(F.array(*sample_cols), hash_to_hex), "")
    )
    signatures = weighted_terms.groupBy(*key_cols, "text_hash").agg(*min_aggs)
    return signatures.select(*key_cols, fingerprint).toDF(*keys, "fingerprint")


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching samples in two fingerprints, from 0 to 1, or null if either is null."""
    samples = indices((F.octet_length(left) / _HEX_DIGITS).cast("int"))

    def is_match(sample: Column) -> Column:
        start = sample * _HEX_DIGITS + 1
        left_digits, right_digits = (
            F.substring(side.cast("binary"), start, _HEX_DIGITS)
            for side in (left, right)
        )
        return left_digits == right_digits

    return F.when(
        right.isNotNull(),
        F.try_divide(F.size(F.filter(samples, is_match)), F.size(samples)),
    )


def _sorted_term_hashes(text: Column, term_words: int) -> Column:
    words = F.regexp_extract_all(ascii_lower(text), F.lit(r"\S+"), 0)
    hashes = F.transform(words, lambda word: F.xxhash64(word))

    def hash_shingles(word_hashes: Column) -> Column:
        count = F.greatest(
            F.size(word_hashes) - term_words + 1, F.least(F.size(word_hashes), F.lit(1))
        )
        return F.transform(
            indices(count),
            lambda i: F.xxhash64(F.slice(word_hashes, i + 1, term_words)),
        )

    return F.sort_array(hashes if term_words == 1 else bind_once(hashes, hash_shingles))


def _term_frequencies(terms: Column) -> Column:
    """Run-length encode a sorted array into (``weight``, ``term``) structs, where the weight is the count."""

    def encode_runs(run_ends: Column) -> Column:
        def encode_run(end: Column, i: Column) -> Column:
            weight = end - F.coalesce(F.get(run_ends, i - 1), F.lit(-1))
            return F.struct(
                weight.cast("double").alias("weight"), terms[end].alias("term")
            )

        return F.transform(run_ends, encode_run)

    return bind_once(
        F.filter(
            indices(F.size(terms)), lambda i: ~terms[i].eqNullSafe(F.get(terms, i + 1))
        ),
        encode_runs,
    )


class _WeightedMinHashSql:
    """Builds the SQL for one sample's hash value from the ``term`` and ``weight`` columns, qualified by ``prefix``."""

    def __init__(self, sample: int | str, prefix: str = ""):
        def uniform(draw_index: int, shift: int, bits: int) -> str:
            hash_sql = f"xxhash64({prefix}term ^ (2L * {sample} + {draw_index}))"
            return f"(((shiftrightunsigned({hash_sql}, {shift}) & {2**bits - 1}L) + 0.5D) * {2.0**-bits!r}D)"

        self._weight = f"{prefix}weight"
        self._u = uniform(1, 0, 32)
        self._v = uniform(0, 0, 32)
        self._product = f"({uniform(0, 32, 16)} * {uniform(0, 48, 16)})"
        self._at_step_zero = f"-ln({self._product}) * {self._v}"
        step = f"floor(ln({self._weight} / {self._u}) / -ln({self._u} * {self._v}))"
        self._at_later_step = (
            f"{self._at_step_zero} * pow({self._u} * {self._v}, {step})"
        )

    def exact(self) -> str:
        return self._by_step(self._at_step_zero, self._at_later_step)

    def up_to(self, upper_bound: str) -> str:
        """Return SQL that yields the exact value, or null if a logarithm-free lower bound exceeds ``upper_bound``."""
        lower_bound = f"(1D - {self._product}) * {self._v}"
        return self._by_step(
            f"IF({lower_bound} <= {upper_bound}, {self._at_step_zero}, NULL)",
            f"IF({lower_bound} * {self._u} <= {upper_bound} * {self._weight}, {self._at_later_step}, NULL)",
        )

    def _by_step(self, step_zero_sql: str, later_step_sql: str) -> str:
        return f"IF({self._weight} * {self._v} < 1D, {step_zero_sql}, {later_step_sql})"
