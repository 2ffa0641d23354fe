from __future__ import annotations

import random
from itertools import accumulate

from pyspark.sql import functions as F

from gatecast.llm.arrays import (
    SPANS_TYPE,
    extract_spans,
    complement_spans,
    merge_spans,
    scan,
)
from gatecast.llm.components import connected_components
from gatecast.session import create_small_df
from tests.comparing import assert_rows_equal


def test_scan_returns_all_intermediate_states_across_blocks(spark):
    inputs = [list(range(n)) for n in (0, 1, 256, 257, 1000)]
    df = create_small_df(spark, enumerate(inputs), "id int, numbers array<int>")
    totals_df = df.select(
        "id", scan(F.col("numbers"), F.lit(0), lambda acc, x: acc + x)
    )
    assert_rows_equal(
        totals_df, [(i, list(accumulate(values))) for i, values in enumerate(inputs)]
    )


def test_spans_are_merged_and_extracted_by_code_point(spark):
    spans = [
        {"start": start, "end": end} for start, end in [(5, 6), (1, 3), (2, 3), (3, 4)]
    ]
    df = create_small_df(
        spark, [("a﻿😀éxyz", spans)], f"text string, spans {SPANS_TYPE}"
    )
    merged = merge_spans(F.col("spans"))
    text = F.col("text")
    substrings_df = df.select(
        extract_spans(text, merged),
        extract_spans(text, complement_spans(merged, F.length(text))),
    )
    assert_rows_equal(substrings_df, [(["﻿😀é", "y"], ["a", "x", "z"])])


def test_connected_components_handles_chain_star_and_degenerate_edges(spark):
    chain = random.Random(1).sample(range(100, 140), 40)
    edges = [
        *zip(chain, chain[1:]),
        *[(1000, leaf) for leaf in range(200, 500)],
        (7, 7),
        (8, None),
        (201, 1000),
    ]
    components_df = connected_components(
        create_small_df(spark, edges, "a bigint, b bigint")
    )
    assert_rows_equal(
        components_df,
        [(node, 100) for node in chain]
        + [(node, 200) for node in [1000, *range(200, 500)]],
    )
