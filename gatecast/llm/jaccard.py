"""Exact Jaccard similarity self-join of documents on word shingles, using signature trees.

A single tree over the whole corpus would have every bit set in its upper nodes. Spark therefore first
partitions the corpus into tiles, in steps that provably preserve every link (pair of similar documents),
and trees are built and traversed per tile:

1. Exact duplicates are collapsed into one text, and each text keeps only the shingles that also occur in
   another text. Texts with too few shared shingles cannot link and are pruned.
2. Texts with the same size and shared shingles, such as one page with different timestamps, have the
   same links and are grouped into one *profile*.
3. Prefix filtering: with shingles ordered from rare to frequent, similar sets share a shingle in their
   prefixes (Chaudhuri, Ganti and Kaushik, 2006). Each prefix shingle maps to a candidate group (column
   ``neighbourhood``) keyed by one of the profiles containing it, so the many shingles of a near-duplicate
   cluster map to only a few groups.
4. A large candidate group is split into chunks, and each pair of chunks forms a *tile* of bounded size.

A tile emits link counts and a spanning forest, at most one row per member, and never the pairs themselves.
Counting every link in a huge near-duplicate cluster requires all of its tiles. Connected components alone
require far fewer: each chunk is compared with one hub chunk, and only the members that remain outside the
group's largest component are compared with all the others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatecast.llm.batches import TokenizedTexts, offsets, split_batches
from gatecast.llm.components import connected_components
from gatecast.llm.copies import DistinctTexts
from gatecast.llm.sharing import BLOCK_SCHEMA, WindowComparison, Occurrences
from gatecast.llm.signature_tree import TreeLevel, find_similar_pairs, token_bitmaps
from gatecast.operators.joins import Lookup, lookup_join, unique_column_name
from gatecast.session import checkpoint_rows
from gatecast.sources.staging import Staging

# Target chunk size. Each member counts as at least _MIN_LOAD shingles, which bounds the members per chunk.
SHINGLES_PER_CHUNK = 1 << 18
_MIN_LOAD = 256
# Shingles are ordered by the logarithm of their frequency to this base, and then by hash.
_FREQUENCY_BASE = 4

_SHINGLE_SETS_SCHEMA = (
    "number bigint, size bigint, n_shared bigint, profile binary, shared array<bigint>"
)
_TILE_RESULTS_SCHEMA = "node bigint, root bigint, links bigint"


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    count_links: bool = True,
) -> DataFrame:
    """Link all documents whose shingle sets have a Jaccard similarity of at least ``min_percent``.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text shorter than ``shingle_words`` forms
    a single shingle. Adds ``n_shingles``, ``component_id`` (the smallest ``doc_id`` in the row's connected
    component) and, with ``count_links``, ``n_links`` (the number of other rows directly linked to this one).

    A null or blank text has no shingles and no links. Duplicate rows link like any other exact duplicates,
    and rows that share an id are each evaluated on their own text. A row with a null id links as usual but
    never supplies the ``component_id``, which is null only if every id in the component is null. Shingles
    are compared by hash.
    """

    def build_output_columns(match: Column) -> dict[str, Column]:
        return {
            "n_shingles": F.zeroifnull(match["size"]),
            "component_id": F.when(match.isNotNull(), match["component_id"]).otherwise(
                F.col("doc_id")
            ),
            **({"n_links": F.zeroifnull(match["n_links"])} if count_links else {}),
        }

    corpus = DistinctTexts.of(docs)
    return corpus.attach(
        _jaccard_self_join(corpus, shingle_words, min_percent, count_links),
        build_output_columns,
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Keep the row with the smallest id in each component of :func:`near_duplicate_groups`.

    Null and blank texts have no links and are all kept. If several rows tie for the smallest id,
    including duplicate rows, exactly one is kept. The output has the same columns as ``docs``.
    """
    corpus = DistinctTexts.of(docs)
    match_col = unique_column_name(docs, "_text")
    joined = corpus.attach(
        _jaccard_self_join(corpus, shingle_words, min_percent, count_links=False),
        lambda match: {match_col: match},
    )
    is_blank = F.isnull(match_col)
    is_canonical = F.col(match_col)["heads_group"] & F.col("doc_id").eqNullSafe(
        F.col(match_col)["component_id"]
    )
    if corpus.ids_repeat:
        deduplicated = (
            joined.where(is_canonical)
            .withColumn(match_col, F.col(match_col)["number"])
            .dropDuplicates([match_col])
        )
        return deduplicated.drop(match_col).unionAll(
            joined.where(is_blank).drop(match_col)
        )
    return joined.where(is_blank | is_canonical).drop(match_col)


def _jaccard_self_join(
    corpus: DistinctTexts, shingle_words: int, min_percent: int, count_links: bool
) -> Lookup:
    if shingle_words < 1 or not 0 < min_percent <= 100:
        raise ValueError("Need shingle_words >= 1 and 0 < min_percent <= 100")
    with Staging(corpus.docs.sparkSession) as staging:
        shingle_sets = staging.write(
            _find_shared_shingles(corpus, shingle_words, min_percent)
        )
        texts = corpus.index.join(shingle_sets.drop("shared"), "number")
        profiles = checkpoint_rows(_group_by_profile(texts))
        nodes = staging.write(_sort_tokens_by_frequency(shingle_sets, profiles))
        members = staging.write(_assign_candidate_groups(nodes, min_percent))

        def join_tiles(candidates: DataFrame, is_probe: Column) -> DataFrame:
            tiles = _assign_tiles(
                candidates.withColumn("leads", is_probe), nodes
            ).groupBy("neighbourhood", "low", "high")
            return staging.write(
                tiles.applyInArrow(
                    lambda tile: _join_tile(tile, min_percent), _TILE_RESULTS_SCHEMA
                )
            )

        tile_results = (
            join_tiles(members, F.lit(True))
            if count_links
            else _compute_spanning_links(members, join_tiles)
        )
        return Lookup.of(_groups(texts, profiles, tile_results, min_percent))


def _find_shared_shingles(
    corpus: DistinctTexts, shingle_words: int, min_percent: int
) -> DataFrame:
    """Return one ``_SHINGLE_SETS_SCHEMA`` row per non-blank text. ``profile`` is null for pruned texts."""
    comparison = WindowComparison.among(corpus, places=2)

    def emit_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            text_ids = batch.column("number").to_numpy()
            rows, keys = _distinct_shingles(
                TokenizedTexts.of(pc.ascii_lower(batch.column("text"))), shingle_words
            )
            yield comparison.blocks(
                Occurrences.of(keys, text_ids[rows], np.zeros_like(rows))
            )
            nonempty_rows, sizes = np.unique(rows, return_counts=True)
            yield comparison.notes(
                Occurrences.of(
                    sizes, text_ids[nonempty_rows], np.ones_like(nonempty_rows)
                )
            )

    compared = comparison.meet(corpus.texts().mapInArrow(emit_shingles, BLOCK_SCHEMA))
    return comparison.shared(
        compared,
        partial(_build_shingle_sets, min_percent=min_percent),
        _SHINGLE_SETS_SCHEMA,
    )


def _distinct_shingles(
    words: TokenizedTexts, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of batch row indices and shingle hashes, deduplicated within each text."""
    is_start = (words.remaining >= length) | (words.places == 0)
    rows = words.rows[is_start]
    keys = words.window_hashes(length)[is_start]
    composite_keys = keys + rows.astype(np.uint64)
    order = np.argsort(composite_keys)
    is_first = np.ones(len(order), bool)
    is_first[order[1:]] = np.diff(composite_keys[order]) != 0
    return rows[is_first], keys[is_first]


def _build_shingle_sets(occurrences: Occurrences, min_percent: int) -> pa.Table:
    """Combine each text's shared shingles (``place`` 0) and its size record (``place`` 1) into one row."""
    occurrences = occurrences[np.lexsort((occurrences.key, occurrences.text))]
    size_records = occurrences[occurrences.place == 1]
    shingles = occurrences[occurrences.place == 0]
    sizes = size_records.key.astype(np.int64)
    rows = np.searchsorted(size_records.text, shingles.text)
    n_shared = np.bincount(rows, minlength=len(size_records))
    is_candidate = 100 * n_shared >= min_percent * sizes
    keys = shingles.key[is_candidate[rows]].view(np.int64)
    bounds = offsets(n_shared * is_candidate)
    profiles = [
        xxhash.xxh3_128_digest(keys[start:end], seed=size) if end > start else None
        for start, end, size in zip(
            bounds.tolist(), bounds[1:].tolist(), sizes.tolist()
        )
    ]
    return pa.table(
        {
            "number": size_records.text,
            "size": sizes,
            "n_shared": n_shared,
            "profile": pa.array(profiles, pa.binary()),
            "shared": pa.ListArray.from_arrays(bounds, keys),
        }
    )


def _group_by_profile(texts: DataFrame) -> DataFrame:
    """Aggregate each profile's first text (``node``), first document (``node_doc``) and row count (``weight``)."""
    return (
        texts.where("profile IS NOT NULL")
        .groupBy("profile")
        .agg(
            F.min("number").alias("node"),
            F.min("first_doc").alias("node_doc"),
            F.sum("copies").alias("weight"),
        )
    )


def _sort_tokens_by_frequency(
    shingle_sets: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Return each node's sorted ``tokens``: shingle hashes with a frequency bucket packed into the high bits."""
    candidates = shingle_sets.where("profile IS NOT NULL").selectExpr(
        "number AS node", "size", "shared"
    )
    nodes = Lookup.of_stored(profiles.select("node", "weight")).attach(
        candidates, ["node"], "inner", salt_by=()
    )
    node_shingles = nodes.select(
        "node", "size", "weight", F.explode("shared").alias("shingle")
    )
    frequent = (
        node_shingles.groupBy("shingle")
        .count()
        .where(F.col("count") >= _FREQUENCY_BASE)
    )
    buckets = frequent.select(
        "shingle", F.floor(F.log(float(_FREQUENCY_BASE), "count")).alias("class")
    )
    token = F.shiftleft(F.zeroifnull("class"), 58) + F.shiftrightunsigned("shingle", 6)
    by_node = lookup_join(node_shingles, buckets, ["shingle"]).groupBy(
        "node", "size", "weight"
    )
    return by_node.agg(F.sort_array(F.collect_list(token)).alias("tokens"))


def _assign_candidate_groups(nodes: DataFrame, min_percent: int) -> DataFrame:
    """Return one row per node and candidate group, with the prefix tokens that map to that group in ``led``."""
    prefix_length = F.expr(
        f"cast(size(tokens) - (size * {min_percent} + 99) div 100 + 1 AS int)"
    )
    prefixes = nodes.select(
        "node",
        "size",
        F.size("tokens").alias("n_tokens"),
        # Key each token's group by the node with the longest prefix, as it also contains most related tokens.
        F.shiftleft(prefix_length.cast("bigint"), 40)
        .bitwiseXOR(F.col("node"))
        .alias("name"),
        F.posexplode(F.slice("tokens", 1, prefix_length)).alias("place", "token"),
    )
    token_groups = prefixes.groupBy("token").agg(
        F.max("name").alias("neighbourhood"), F.count("*").alias("holders")
    )
    assigned = lookup_join(
        prefixes, token_groups.where("holders > 1").drop("holders"), ["token"], "inner"
    )
    members = checkpoint_rows(
        assigned.groupBy("node", "size", "name", "neighbourhood").agg(
            F.collect_list("token").alias("led"),
            F.max(F.col("n_tokens") - F.col("place")).alias("reach"),
            F.least(
                F.greatest(F.max("n_tokens"), F.lit(_MIN_LOAD)),
                F.lit(SHINGLES_PER_CHUNK // 2),
            ).alias("load"),
        )
    )
    # Positional filter: a pair whose first common token maps to this group can only overlap from that token on.
    min_sizes = members.groupBy("neighbourhood").agg(F.min("size").alias("smallest"))
    can_link = f"100 * bigint(reach) >= {min_percent} * (size + greatest(smallest, reach) - reach)"
    return (
        lookup_join(members, min_sizes, ["neighbourhood"])
        .where(can_link)
        .drop("size", "reach", "smallest")
    )


def _assign_tiles(members: DataFrame, nodes: DataFrame) -> DataFrame:
    """Replicate each member to its tiles. Two chunks form a tile if either holds probe members (``leads``)."""
    is_probe = F.col("leads")
    n_probe_chunks = F.col("n_leading")
    n_other_chunks = F.col("n_others")
    chunk_counts = members.groupBy("neighbourhood").agg(
        _chunk_count(is_probe).alias("n_leading"),
        _chunk_count(~is_probe).alias("n_others"),
    )
    chunk_id = F.when(is_probe, F.pmod(F.hash("node"), n_probe_chunks)).otherwise(
        n_probe_chunks + F.pmod(F.hash("node"), n_other_chunks)
    )
    return (
        lookup_join(
            members, chunk_counts.where(n_probe_chunks > 0), ["neighbourhood"], "inner"
        )
        .join(nodes, "node")
        .withColumn("piece", chunk_id)
        .withColumn(
            "other",
            F.explode(
                F.sequence(
                    F.lit(0),
                    n_probe_chunks + F.when(is_probe, n_other_chunks).otherwise(0) - 1,
                )
            ),
        )
        .withColumns(
            {"low": F.least("piece", "other"), "high": F.greatest("piece", "other")}
        )
        .select("neighbourhood", "low", "high", "piece", "led", *nodes.columns)
    )


def _chunk_count(condition: Column) -> Column:
    return F.ceil(
        F.sum(F.when(condition, F.col("load")).otherwise(0)) / SHINGLES_PER_CHUNK
    )


def _compute_spanning_links(
    members: DataFrame, join_tiles: Callable[[DataFrame, Column], DataFrame]
) -> DataFrame:
    """Return tile results that yield the exact components, skipping only pairs already known to be connected."""
    chunk_counts = members.groupBy("neighbourhood").agg(
        _chunk_count(F.lit(True)).alias("pieces")
    )
    large_groups = Lookup.of(chunk_counts.where("pieces > 1"))
    in_hub = (F.col("name") == F.col("neighbourhood")) | (
        F.pmod(F.xxhash64("node"), 2 * F.col("pieces")) == 0
    )
    tile_results = join_tiles(
        large_groups.attach(members, ["neighbourhood"]), F.isnull("pieces") | in_hub
    )
    if not large_groups.n_rows:
        return tile_results

    partial_components = connected_components(tile_results.select("node", "root"))
    large_members = large_groups.attach(members, ["neighbourhood"], "left_semi").join(
        partial_components, "node", "left"
    )
    large_members = checkpoint_rows(
        large_members.withColumn("component", F.coalesce("component", "node"))
    )
    component_sizes = large_members.groupBy("neighbourhood", "component").count()
    largest = component_sizes.groupBy("neighbourhood").agg(
        F.max(F.struct("count", "component"))["component"].alias("main")
    )
    return tile_results.union(
        join_tiles(
            lookup_join(large_members, largest, ["neighbourhood"]),
            F.col("component") != F.col("main"),
        )
    )


def _join_tile(tile: pa.Table, min_percent: int) -> pa.Table:
    """Return each linked member's root (the smallest node connected to it in this tile) and linked row count.

    A pair may occur in several candidate groups. It is counted only in the group of its first common token.
    """
    node, size, weight, chunk_id = (
        tile.column(name).to_numpy() for name in ("node", "size", "weight", "piece")
    )
    tokens = tile.column("tokens").combine_chunks()
    rows = tokens.value_parent_indices().to_numpy()
    n_tokens = tokens.value_lengths().to_numpy()
    vocabulary, bitmaps = token_bitmaps(rows, tokens.flatten().to_numpy(), len(node))
    is_group_token = np.isin(vocabulary, pc.list_flatten(tile.column("led")).to_numpy())

    # Sort so that adjacent leaves are similar, giving tree nodes narrow size ranges and few set bits.
    order = np.lexsort((n_tokens, size))
    sides = [
        order[chunk_id[order] == side]
        for side in {tile[name][0].as_py() for name in ("low", "high")}
    ]
    leaves = [TreeLevel.leaves(bitmaps[side], size[side]) for side in sides]

    node_order = np.argsort(node)
    labels = np.argsort(node_order)
    links = np.zeros(len(node), np.int64)
    for left, right, first_common in find_similar_pairs(
        leaves[0], leaves[-1], min_percent
    ):
        src = sides[0][left]
        dst = sides[-1][right]
        should_count = is_group_token[first_common]
        np.add.at(links, src, weight[dst] * should_count)
        np.add.at(links, dst, weight[src] * should_count)
        labels = _union_components(labels, src, dst)
    root = node[node_order[labels]]
    return pa.table({"node": node, "root": root, "links": links}).filter(
        (root != node) | (links > 0)
    )


def _union_components(
    labels: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Merge the components connected by the edges (``src``, ``dst``), keeping the smallest label of each."""
    while (unmerged := labels[src] != labels[dst]).any():
        src, dst = src[unmerged], dst[unmerged]
        parent = np.arange(len(labels))
        np.minimum.at(
            parent,
            np.maximum(labels[src], labels[dst]),
            np.minimum(labels[src], labels[dst]),
        )
        while (parent != parent[parent]).any():
            parent = parent[parent]
        labels = parent[labels]
    return labels


def _groups(
    texts: DataFrame, profiles: DataFrame, tile_results: DataFrame, min_percent: int
) -> DataFrame:
    """Join components and link counts from the profiles back to all non-blank texts."""
    components = connected_components(tile_results.select("node", "root"))
    component_docs = profiles.select(
        F.col("node").alias("component"), F.col("node_doc").alias("component_doc")
    )
    linked_nodes = lookup_join(components, component_docs, ["component"]).join(
        tile_results.groupBy("node").agg(F.sum("links").alias("outer_links")), "node"
    )
    enriched_texts = lookup_join(
        texts, profiles.join(linked_nodes, "node", "left"), ["profile"]
    )

    links_within_profile = F.expr(
        f"100 * n_shared >= {min_percent} * (2 * size - n_shared)"
    )

    def resolve_group_value(
        component_col: str, profile_col: str, text_col: str
    ) -> Column:
        fallback = F.when(links_within_profile, F.col(profile_col)).otherwise(
            F.col(text_col)
        )
        return F.when(F.col("component").isNotNull(), F.col(component_col)).otherwise(
            fallback
        )

    inner_links = (
        F.when(links_within_profile, F.col("weight")).otherwise(F.col("copies")) - 1
    )
    return enriched_texts.select(
        "digest",
        "number",
        "size",
        resolve_group_value("component_doc", "node_doc", "first_doc").alias(
            "component_id"
        ),
        (resolve_group_value("component", "node", "number") == F.col("number")).alias(
            "heads_group"
        ),
        (inner_links + F.zeroifnull("outer_links")).alias("n_links"),
    )
