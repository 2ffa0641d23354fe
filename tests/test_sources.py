"""Tests for file and database sources. The edge-case strings and the password are dummy values."""

from __future__ import annotations

import pytest
from gatecast.operators.frames import MissingColumnsError
from gatecast.session import create_small_df
from gatecast.sources import archives
from gatecast.sources.csv_files import stage_csv_files
from gatecast.sources.staging import Staging
from tests.building import (
    make_feature_row,
    session_settings,
    values,
    write_csv_file,
)
from tests.comparing import assert_rows_equal

EDGE_CASE_TEXTS = [
    " a ",
    'x,"y"',
    "Å7Ö",
    "a\\",
    '\\"',
    "two\nlines",
    "cr\r\nlf",
    "NULL",
    "#1",
    '"',
    " ",
    None,
]
EDGE_CASE_FEATURES = [
    make_feature_row(
        2**40 + i, 0, weather_code=text, temp_c=0.1 + i / 3, dep_delay=1e-300
    )
    for i, text in enumerate(EDGE_CASE_TEXTS)
]
LINES_SCHEMA = "file_name string, line_no bigint, line_text string"


def test_csv_columns_are_resolved_by_name_regardless_of_layout(spark, tmp_path):
    write_csv_file(tmp_path / "one file.csv", ["A", "B", ""], [{"a": "1,2", "b": " x"}])
    write_csv_file(
        tmp_path / "two[1].csv",
        ["extra", "b", "a"],
        [{"extra": "p\nq", "a": "3", "b": 'y"'}],
    )
    (tmp_path / "marked.csv").write_text(
        "\ufeffa,b\n4\n5,z,surplus\n", encoding="utf-8"
    )
    staged_df = stage_csv_files(
        Staging(spark), str(tmp_path), ["a", "b"], multiline=True
    )
    assert_rows_equal(staged_df, [("1,2", " x"), ("3", 'y"'), ("4", None), ("5", "z")])


def test_empty_field_is_empty_string_if_quoted_and_null_otherwise(spark, tmp_path):
    (tmp_path / "a.csv").write_text('a,b\n"",\n')
    assert_rows_equal(
        stage_csv_files(Staging(spark), str(tmp_path), ["a", "b"]), [("", None)]
    )


def test_csv_with_swapped_columns_is_read_using_its_own_header(spark, tmp_path):
    (tmp_path / "long.csv").write_text("a,b\n" + "1,2\n" * 500)
    (tmp_path / "swapped.csv").write_text("b,a\n2,1\n")
    (tmp_path / "empty.csv").touch()
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        assert_rows_equal(
            stage_csv_files(Staging(spark), str(tmp_path), ["a", "b"]),
            [("1", "2")] * 501,
        )


@pytest.mark.parametrize("n_sound_files", [0, 2])
def test_csv_with_missing_columns_raises_error_with_file_name(
    spark, tmp_path, n_sound_files
):
    for i in range(n_sound_files):
        write_csv_file(tmp_path / f"{i}.csv", ["a", "b", "c"], [{"a": "1"}])
    write_csv_file(tmp_path / "short.csv", ["a"], [{"a": "1"}])
    with pytest.raises(
        MissingColumnsError, match="short.csv lacks required columns: b, c"
    ):
        stage_csv_files(Staging(spark), str(tmp_path), ["a", "b", "c"])


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path):
    for name in ("a", "b"):
        (tmp_path / name).write_text(
            "".join(f"{number}\n" for number in range(1, 1001))
        )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        lines_df = archives.read_lines(spark, str(tmp_path)).select(
            "line_no", "line_text"
        )
    assert_rows_equal(
        lines_df, [(number, str(number)) for number in range(1, 1001)] * 2
    )


def test_scan_fields_uses_per_file_headers(spark):
    lines = [
        ("f", 1, 'B,"a",b'),
        ("f", 2, '1,"x,y",2,3'),
        ("f", 3, ""),
        ("f", 4, '""'),
        ("headless", 2, "1,2"),
    ]
    fields_df = archives.scan_fields(
        create_small_df(spark, lines, LINES_SCHEMA), ["a", "b", "c"]
    )
    assert_rows_equal(
        fields_df, [("f", 2, "x,y", "1", None), ("f", 4, None, None, None)]
    )


def test_check_headers_handles_padded_duplicate_empty_and_missing_headers(spark):
    lines = [
        ("ok", 1, "B,A,a,"),
        ("padded", 1, "a, b"),
        ("empty", 1, ""),
        ("headless", 2, "1,2"),
    ]
    expected = [
        ("ok", "", 1, 0, True),
        ("padded", "b", 1, 0, False),
        ("empty", "a,b", 0, 0, False),
        ("headless", "a,b", 0, 1, False),
    ]
    assert_rows_equal(
        archives.check_headers(create_small_df(spark, lines, LINES_SCHEMA), ["a", "b"]),
        expected,
    )
