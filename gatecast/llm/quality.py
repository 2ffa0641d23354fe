"""Score text quality with a k-nearest-neighbour classifier in a latent space.

Texts are represented as TF-IDF vectors and reduced to a few dimensions by a truncated SVD of the labelled
sample (latent semantic analysis; Deerwester et al., 1990). The labelled vectors are broadcast, and every
text is compared with all of them in batches, without a shuffle.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatecast.llm.batches import (
    TokenizedTexts,
    to_binary_array,
    from_binary_array,
    hash_values,
    map_texts,
    offsets,
)
from gatecast.llm.rows import text_or_empty, apply_preserving_schema

# Each word contributes four terms: the word and its shape (both hashed), its length, and the distance to
# its previous occurrence. These are the numbers of feature columns for each term type.
_WORDS = 384
_SHAPES = 320
_LENGTHS = 32
_DISTANCES = 32
N_TERMS = _WORDS + _SHAPES + _LENGTHS + _DISTANCES

_DOT_PRODUCTS_PER_BATCH = 1 << 21
# Similarities within this tolerance are tied, which absorbs rounding errors that depend on the batch shape.
_TIE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class QualityClassifier:
    """A k-NN model: the term projection, the training unit ``vectors``, their ``labels``, and k (``neighbours``)."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str = "quality",
        max_examples: int = 8192,
        dimensions: int = 48,
        neighbours: int = 15,
    ) -> QualityClassifier:
        """Fit on at most ``max_examples`` labelled documents, sampled by a hash of ``doc_id``.

        Only the sampled documents are collected (3 KB each) and broadcast (8 bytes per dimension).
        Labels are 0 or 1. Null labels, null ids and texts without words are ignored. If an id has
        multiple labels they are averaged, and if it has multiple texts the minimum is used.
        """
        if min(max_examples, dimensions, neighbours) < 1:
            raise ValueError("max_examples, dimensions and neighbours must be positive")
        mean_labels = (
            labels.groupBy("doc_id")
            .agg(F.avg(F.col(label_col).cast("double")).alias("label"))
            .dropna()
        )
        matched_labels = mean_labels.join(docs.select("doc_id").distinct(), "doc_id")
        sample = matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
            max_examples
        )
        texts = docs.select("doc_id", text_or_empty().alias("text")).join(
            F.broadcast(sample), "doc_id"
        )
        examples = texts.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
        table = (
            map_texts(examples, _pack_term_vectors, "terms binary")
            .drop("text")
            .toArrow()
            .sort_by("doc_id")
        )

        terms = np.frombuffer(b"".join(table["terms"].to_pylist()), np.float32).reshape(
            -1, N_TERMS
        )
        has_words = terms.any(axis=1)
        terms = terms[has_words]
        idf = 1 + np.log((1 + len(terms)) / (1 + np.count_nonzero(terms, axis=0)))
        tfidf = _l2_normalize(terms * idf.astype(np.float32))
        _, eigenvectors = np.linalg.eigh((tfidf.T @ tfidf).astype(np.float64))
        projection = (
            idf[:, None]
            * eigenvectors[:, ::-1][:, : min(dimensions, max(1, len(terms)))]
        )
        return cls(
            projection,
            _l2_normalize(terms @ projection),
            table["label"].to_numpy()[has_words],
            neighbours,
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, from 0 to 1, and ``predicted``, which is 1 if the score is at least 0.5.

        The score is the mean label of the nearest neighbours, weighted by cosine similarity, and depends
        only on the text. All examples tied for k-th place are included. A null or wordless text scores 0.
        A text with no similar examples gets the mean label, or 0.5 if the training set was empty.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)
        scored = map_texts(
            docs,
            lambda texts: [pa.array(broadcast_model.value.vote(texts))],
            "score double",
        )
        return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))

    def keep_good(self, docs: DataFrame) -> DataFrame:
        """Return the rows that :meth:`score` predicts as 1, unchanged. Texts without words are dropped."""
        return apply_preserving_schema(
            docs, lambda df: self.score(df).where("predicted = 1")
        )

    def embed(self, texts: pa.Array) -> np.ndarray:
        """Return a unit vector in the latent space for each text, or a zero vector if it has no words."""
        return _l2_normalize(
            _build_term_vectors(TokenizedTexts.of(texts)) @ self.projection
        )

    def vote(self, texts: pa.Array) -> np.ndarray:
        """Return the k-NN score of each text, computing similarities in batches of bounded size."""
        scores = np.full(len(texts), self.labels.mean() if len(self.labels) else 0.5)
        batch_size = max(1, _DOT_PRODUCTS_PER_BATCH // max(N_TERMS, len(self.labels)))
        for start in range(0, len(texts), batch_size):
            terms = _build_term_vectors(
                TokenizedTexts.of(texts[start : start + batch_size])
            )
            batch_scores = scores[start : start + batch_size]
            if len(self.labels):
                similarities = _l2_normalize(terms @ self.projection) @ self.vectors.T
                kth = max(0, len(self.labels) - self.neighbours)
                threshold = np.maximum(
                    np.partition(similarities, kth)[:, kth] - _TIE_TOLERANCE,
                    _TIE_TOLERANCE,
                )
                rows, neighbour_idx = np.nonzero(similarities >= threshold[:, None])
                weights = np.bincount(
                    rows, similarities[rows, neighbour_idx], len(batch_scores)
                )
                votes = np.bincount(
                    rows,
                    similarities[rows, neighbour_idx] * self.labels[neighbour_idx],
                    len(batch_scores),
                )
                np.divide(votes, weights, out=batch_scores, where=weights > 0)
            batch_scores[~terms.any(axis=1)] = 0.0
        return scores.round(9)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def _pack_term_vectors(texts: pa.Array) -> list[pa.Array]:
    terms = _build_term_vectors(TokenizedTexts.of(texts))
    return [
        to_binary_array(terms, np.arange(len(terms) + 1) * N_TERMS * terms.itemsize)
    ]


def _build_term_vectors(words: TokenizedTexts) -> np.ndarray:
    """Return one row of term counts per text, square-root scaled to dampen the most frequent terms."""
    vocab_bytes, word_offsets = from_binary_array(words.vocabulary)
    feature_groups = (
        (
            (hash_values(words.vocabulary) % _WORDS).astype(np.int16)[words.codes],
            _WORDS,
        ),
        (
            (_shape_hashes(vocab_bytes, word_offsets) % _SHAPES).astype(np.int16)[
                words.codes
            ],
            _SHAPES,
        ),
        (np.minimum(np.diff(word_offsets), _LENGTHS - 1)[words.codes], _LENGTHS),
        (_repeat_distance_buckets(words), _DISTANCES),
    )
    n_texts = len(words.counts)
    counts = [
        np.bincount(words.rows * width + terms, minlength=n_texts * width).reshape(
            n_texts, width
        )
        for terms, width in feature_groups
    ]
    return np.sqrt(np.hstack(counts), dtype=np.float32)


def _shape_of_byte(byte: int) -> int:
    """Map ASCII uppercase letters to ``A``, digits to ``0``, punctuation to itself, and other bytes to ``a``."""
    for chars, shape in (
        (string.ascii_uppercase, "A"),
        (string.digits, "0"),
        (string.punctuation, None),
    ):
        if chr(byte) in chars:
            return ord(shape) if shape else byte
    return ord("a")


_BYTE_SHAPES = np.array([_shape_of_byte(byte) for byte in range(256)], np.uint8)


def _shape_hashes(vocab_bytes: np.ndarray, word_offsets: np.ndarray) -> np.ndarray:
    """Hash each word's shape, collapsing consecutive repeats: ``Hello!!`` has the shape ``Aa!``."""
    shapes = _BYTE_SHAPES[vocab_bytes]
    is_run_start = np.ones(len(shapes) + 1, bool)
    is_run_start[1:-1] = shapes[1:] != shapes[:-1]
    is_run_start[word_offsets] = True
    encoded = to_binary_array(
        shapes[is_run_start[:-1]], offsets(is_run_start[:-1])[word_offsets]
    ).dictionary_encode()
    return hash_values(encoded.dictionary)[encoded.indices.to_numpy()]


def _repeat_distance_buckets(words: TokenizedTexts) -> np.ndarray:
    """Return the bit length of each word's distance to its previous occurrence in the text, or 0 if none."""
    occurrences = np.sort(
        words.codes.astype(np.int64) << 32 | np.arange(len(words.codes))
    )
    word_idx = occurrences[1:] & 0xFFFFFFFF
    distance = np.diff(occurrences)
    is_repeat = distance <= words.places[word_idx]
    buckets = np.zeros(len(occurrences), np.int64)
    buckets[word_idx[is_repeat]] = np.frexp(distance[is_repeat])[1]
    return buckets
