"""Tests for the text file readers. Malformed inputs are synthetic and verify that loading fails."""

import gzip

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from featureworks.session import using_settings
from featureworks.sources.delimited import (
    read_csv,
    read_inferred_csv,
    read_numbered_csv,
)
from featureworks.sources.escaped import EscapedTextFormat
from tests.support import SPARK_ERRORS, assert_rows_equal

TINY_SPLIT_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "24",
    "spark.sql.files.openCostInBytes": "1",
}


def write(path, text):
    path.write_bytes(
        gzip.compress(text.encode()) if path.suffix == ".gz" else text.encode()
    )
    return str(path.parent)


def escape(text):
    return (
        r"\N"
        if text is None
        else "".join("\\" + char if char in "\\,\n\r" else char for char in text)
    )


def read_escaped(spark, input_dir):
    return EscapedTextFormat().read(spark, input_dir, "id long, text string")


@pytest.mark.parametrize(
    "line",
    ["1", "1,2,3", "1,x", "1.5,2", "", " ", "1,4.5d", "1,0x1p3", " 1,2", f"{2**63},2"],
)
def test_malformed_csv_line_fails(spark, tmp_path, line):
    with pytest.raises(SPARK_ERRORS):
        read_csv(
            spark, write(tmp_path / "a.csv.gz", f"7,8\n{line}\n"), "a long, b double"
        ).collect()


@pytest.mark.parametrize(
    "time",
    [
        "2019",
        "2019-04-01",
        "2019-04-01 10",
        "2019-02-30 00:00:00",
        "2019-04-01 00:00:00Z",
    ],
)
def test_incomplete_or_invalid_timestamp_fails(spark, tmp_path, time):
    with pytest.raises(SPARK_ERRORS, match="b is no timestamp_ntz"):
        read_csv(
            spark, write(tmp_path / "a.csv", f"1,{time}\n"), "a long, b timestamp_ntz"
        ).collect()


def test_quoted_line_breaks_are_preserved_with_lf_and_crlf_endings(spark, tmp_path):
    for name, line_ending in (("unix.csv", "\n"), ("dos file.csv", "\r\n")):
        write(
            tmp_path / name,
            line_ending.join(["id,address", '1,"a\r\nb\nc\rd"', "2,plain", ""]),
        )
    assert_rows_equal(
        read_inferred_csv(spark, str(tmp_path)), [(1, "a\r\nb\nc\rd"), (2, "plain")] * 2
    )


def test_header_order_mismatch_fails(spark, tmp_path):
    with pytest.raises(SPARK_ERRORS):
        read_csv(
            spark,
            write(tmp_path / "a.csv", "b,a\n1,2\n"),
            "a long, b long",
            header=True,
        ).collect()


def test_schema_inference_keeps_text_columns_as_strings(spark, tmp_path):
    input_dir = write(
        tmp_path / "a.csv",
        'Zip,Avg. Length,Note\r\n00227,1.5,"a ""b"",\nc\\"\r\n10001,2,\r\n',
    )
    df = read_inferred_csv(spark, input_dir, text_columns=["zip"])
    assert df.dtypes == [
        ("Zip", "string"),
        ("Avg. Length", "double"),
        ("Note", "string"),
    ]
    assert_rows_equal(df, [("00227", 1.5, 'a "b",\nc\\'), ("10001", 2.0, None)])
    with pytest.raises(ValueError, match="postal"):
        read_inferred_csv(spark, input_dir, text_columns=["postal"])


def test_lines_are_numbered_across_files_and_splits(spark, tmp_path):
    for name, numbers in {
        "c.csv": range(45, 50),
        "a.csv": range(40),
        "b.csv.gz": range(40, 45),
    }.items():
        write(tmp_path / name, "".join(f"{number}\n" for number in numbers))
    with using_settings(spark, TINY_SPLIT_SETTINGS):
        numbered_df = read_numbered_csv(spark, str(tmp_path), "value long", "line")
    assert_rows_equal(numbered_df, [(number, number) for number in range(50)])


@settings(max_examples=8, deadline=None)
@given(
    texts=st.lists(
        st.none() | st.text(alphabet='\\,\n\r"N é', max_size=30),
        min_size=8,
        max_size=15,
    )
)
def test_escaped_records_round_trip_across_split_boundaries(
    spark, tmp_path_factory, texts
):
    input_dir = tmp_path_factory.mktemp("escaped")
    for name in ("plain.txt", "packed.txt.gz"):
        write(
            input_dir / name,
            "id,text\n"
            + "".join(f"{key},{escape(text)}\n" for key, text in enumerate(texts)),
        )
    with using_settings(spark, TINY_SPLIT_SETTINGS):
        assert_rows_equal(
            read_escaped(spark, str(input_dir)), list(enumerate(texts)) * 2
        )


@pytest.mark.parametrize(
    "record", ["2\n", "2,a,b\n", "\n", "2\\,a\n", "x,a\n", "2,a\\", "2,a,b\\"]
)
def test_malformed_escaped_record_fails(spark, tmp_path, record):
    with pytest.raises(SPARK_ERRORS, match="a.txt"):
        read_escaped(
            spark, write(tmp_path / "a.txt", f"id,text\n1,fine\n{record}")
        ).collect()


def test_escaped_format_supports_custom_options(spark, tmp_path):
    input_dir = write(tmp_path / "a.txt", "1|a,b\\|c\n2|-")
    df = EscapedTextFormat(delimiter="|", null_marker="-", header=False).read(
        spark, input_dir, "id int, text string"
    )
    assert_rows_equal(df, [(1, "a,b|c"), (2, None)])
