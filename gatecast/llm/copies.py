"""Deduplicate identical texts so that downstream work is independent of duplicate group size."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatecast.llm.rows import attach, text_or_empty
from gatecast.operators.joins import Lookup
from gatecast.operators.ordering import add_row_numbers
from gatecast.session import repartition_if_small


def _text_digest() -> Column:
    return F.unhex(F.sha2(text_or_empty(), 256)).substr(1, 16)


@dataclass(frozen=True)
class DistinctTexts:
    """The distinct texts in a corpus, numbered from 0 in order of their minimum ``doc_id``.

    Texts that appear only in rows with a null id sort last, and ties are broken by text digest.
    ``index`` has one row per text: ``number``, ``digest``, ``first_doc``, ``copies`` and ``n_bytes``.
    """

    docs: DataFrame
    index: DataFrame
    count: int
    total_bytes: int
    longest_bytes: int

    @classmethod
    def of(cls, docs: DataFrame) -> DistinctTexts:
        groups = docs.groupBy(_text_digest().alias("digest")).agg(
            F.min("doc_id").alias("first_doc"),
            F.count("*").alias("copies"),
            F.max(F.octet_length(text_or_empty())).alias("n_bytes"),
        )
        flagged_df = groups.withColumn("nameless", F.isnull("first_doc"))
        index = add_row_numbers(
            flagged_df,
            ["nameless", "first_doc", "digest"],
            "number",
            groups.columns,
            first=0,
        )
        stats = index.agg(F.count("*"), F.sum("n_bytes"), F.max("n_bytes")).first()
        return cls(docs, index, *[value or 0 for value in stats])

    @cached_property
    def ids_repeat(self) -> bool:
        return not self.docs.groupBy("doc_id").count().where("count > 1").isEmpty()

    def texts(self) -> DataFrame:
        """Return ``number`` and ``text`` for each distinct text, taken from its first document.

        Rows are sorted within partitions so that a task retried after executor loss produces the same batches.
        """
        indexed_docs = attach(
            repartition_if_small(
                self.docs.select("doc_id", text_or_empty().alias("text"))
            ),
            _text_digest(),
            Lookup.of_stored(self.index.select("digest", "number", "first_doc")),
            lambda entry: {"number": entry["number"], "first_doc": entry["first_doc"]},
        )
        first_docs = indexed_docs.where(
            F.col("doc_id").eqNullSafe(F.col("first_doc"))
        ).select("number", "text")
        # Duplicates can remain only if doc_id is not unique, so skip shuffling the texts otherwise.
        deduplicated = (
            first_docs.dropDuplicates(["number"]) if self.ids_repeat else first_docs
        )
        return deduplicated.sortWithinPartitions("number")

    def attach(
        self,
        digest_lookup: Lookup,
        build_columns: Callable[[Column], dict[str, Column]],
    ) -> DataFrame:
        """Join all documents to a lookup keyed on its first column, ``digest``, adding ``build_columns(row)``."""
        return attach(self.docs, _text_digest(), digest_lookup, build_columns)
