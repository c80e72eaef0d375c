"""Tests for the CSV dialect. The malformed records are synthetic."""

import random
from datetime import datetime
from itertools import product

import pytest
from py4j.protocol import Py4JJavaError

from tallyworks.errors import DataQualityError
from tallyworks.sources import csv_files, csv_records, inference
from tallyworks.sources.csv_records import FILE_NAME, MALFORMED
from tallyworks.sources.literal import create_literal_df
from tallyworks.sources.schemas import INT, TEXT, build_schema
from tests.support import (
    large_table_session,
    assert_same_rows,
    csv_record,
    get_physical_plan,
    collect_tuples,
)


def read(spark, directory, columns=("x", "y")):
    records_df = csv_records.read_records(spark, str(directory), columns, "*.csv")
    return csv_records.split_fields(records_df, columns)


def write_and_read(spark, directory, file_contents):
    for name, content in file_contents.items():
        (directory / name).write_bytes(content.encode())
    return read(spark, directory)


def session_with_block_size(spark, size):
    session = large_table_session(spark)
    session.conf.set("spark.sql.files.maxPartitionBytes", size)
    return session


def test_round_trip_preserves_special_characters(spark, tmp_path):
    special_chars = '",\n\r\\ #\t\0é'
    texts = [
        "".join(chars)
        for length in (1, 2, 3)
        for chars in product(special_chars, repeat=length)
    ]
    df = create_literal_df(
        spark, [(text, text) for text in texts], "first string, last string"
    )

    assert csv_files.write_csv(df, str(tmp_path)) == len(texts)
    assert_same_rows(csv_files.read_csv(spark, str(tmp_path), df.schema), df)
    assert_same_rows(read(spark, tmp_path, df.columns).select(df.columns), df)


def test_write_overwrites_and_empty_strings_are_read_as_null(spark, tmp_path):
    df = create_literal_df(
        spark, [(1, ""), (2, None), (3, "null")], "id int, text string"
    )
    for _ in range(2):
        csv_files.write_csv(df, str(tmp_path))
    result_df = csv_files.read_csv(spark, str(tmp_path), df.schema)
    assert_same_rows(result_df, [(1, None), (2, None), (3, "null")])


@pytest.mark.parametrize("content", ["id,text\nseven,a\n", "text,id\n1,2\n"])
def test_typed_read_fails_on_invalid_value_or_header(spark, tmp_path, content):
    (tmp_path / "table.csv").write_text(content)
    df = csv_files.read_csv(spark, str(tmp_path), build_schema(id=INT, text=TEXT))
    with pytest.raises(Py4JJavaError, match="table.csv"):
        df.collect()


def test_file_without_multiline_fields_is_split_without_shuffle(spark, tmp_path):
    content = "x,y\n" + "".join(f'{i},"a,b"\n' for i in range(500))
    df = write_and_read(
        session_with_block_size(spark, 1000), tmp_path, {"a.csv": content}
    )
    assert df.rdd.getNumPartitions() > 1 and "Exchange" not in get_physical_plan(df)
    assert_same_rows(df.select("x", "y"), [(str(i), "a,b") for i in range(500)])


def test_field_can_span_multiple_blocks(spark, tmp_path):
    rows = [("1", 'x,y\n\n"z",\r\n' * 20), ("x", "y"), ("\n" * 100, "3")]
    content = "\r\n" * 30 + "\n".join(map(csv_record, [("x", "y"), *rows]))
    records_df = write_and_read(
        session_with_block_size(spark, 37), tmp_path, {"a.csv": content}
    )
    assert_same_rows(records_df, [("a.csv", *row, None) for row in rows])


def test_records_are_not_truncated_or_dropped(spark, tmp_path):
    expected = {
        '1,"cat\r"': ("1", "cat\r", False),
        '2,"\r"': ("2", "\r", False),
        "\r3,starts with a return": ("\r3", "starts with a return", False),
        '#4,a 5" disk': ("#4", 'a 5" disk', False),
        '"5"x,""': ('"5"x', "", False),
        "," * 20_999: (None, "," * 20_998, True),
        " ": (" ", None, True),
        '6,"never closed\n7,a': ("6", '"never closed\n7,a', True),
    }
    records_df = write_and_read(
        spark, tmp_path, {"a.csv": "\ufeffx,y\r\n" + "\r\n".join(expected)}
    )
    assert_same_rows(
        records_df.drop(FILE_NAME),
        [
            (x, y, text if is_malformed else None)
            for text, (x, y, is_malformed) in expected.items()
        ],
    )


def test_rejects_file_with_mismatched_header(spark, tmp_path):
    with pytest.raises(DataQualityError, match="b.csv has the header y,x"):
        write_and_read(
            spark, tmp_path, {"a.csv": '"X",y\n1,2\n', "b.csv": "y,x\n1,2\n"}
        )


def test_infers_boolean_date_and_timestamp_types(spark, tmp_path, warehouse):
    (tmp_path / "a.csv").write_text(
        "flag,day,time,no_day,number\n"
        " TRUE,2024-02-29,2025-03-09T02:30:00,2024-02-29,NaN\n"
        "false,,2025-03-10,2025-02-29,1e3\n"
        "slipped,record\n"
    )
    counts = inference.load_inferred(str(tmp_path / "a.csv"), warehouse, "a")
    assert counts == {"inferred": 2, "rejected": 1}
    assert collect_tuples(
        inference.describe_inferred(warehouse.table("inferred", "a").read())
    ) == [
        ("flag", "boolean", 2, 1, None, None),
        ("day", "date", 1, None, datetime(2024, 2, 29), datetime(2024, 2, 29)),
        (
            "time",
            "timestamp",
            2,
            None,
            datetime(2025, 3, 9, 2, 30),
            datetime(2025, 3, 10),
        ),
        ("no_day", "text", 2, None, None, None),
        ("number", "fractional", 2, None, None, None),
    ]


def test_schema_inference_preserves_values(spark, tmp_path):
    bigint_overflow = 2**63
    (tmp_path / "a.csv").write_text(
        f"file_name,count,huge,price\nNA,7,{bigint_overflow},1\n3,,1,2.5\nx,y\n"
    )
    df = inference.read_csv_inferred(spark, str(tmp_path))
    assert [dtype for _, dtype in df.dtypes] == ["string", "bigint", "double", "double"]
    assert collect_tuples(df) == [("NA", 7, bigint_overflow, 1.0), ("3", None, 1, 2.5)]


def test_directory_scan_preserves_fields_with_mixed_line_endings(spark, tmp_path):
    records_df = write_and_read(
        spark,
        tmp_path,
        {
            "mixed.csv": '\r\nx,y\r\n"a\r\nb",1\r\n\r\n"c\nd","2"\r\n\n e\\,\r\nf,"""q"""\n,last',
            "50% + more [é].csv": "x,y\nNA,3\n",
            "header only.csv": "x,y",
            "empty.csv": "",
            "notes.md": "x,y\nnot,data\n",
        },
    )
    assert_same_rows(
        records_df,
        [
            ("mixed.csv", "a\r\nb", "1", None),
            ("mixed.csv", "c\nd", "2", None),
            ("mixed.csv", " e\\", None, None),
            ("mixed.csv", "f", '"q"', None),
            ("mixed.csv", None, "last", None),
            ("50% + more [é].csv", "NA", "3", None),
        ],
    )


def test_directory_scan_detects_record_boundaries_in_random_input(spark, tmp_path):
    rng = random.Random(5)
    content, expected = "x,y", []
    for field_count in rng.choices([2, 2, 2, 3], k=2000):
        fields = [
            "".join(rng.choices('",\n\r\\ #\té', k=rng.randrange(5)))
            for _ in range(field_count)
        ]
        record = csv_record(fields)
        content += rng.choice(["\n", "\r\n", "\r\n\r\n"]) + record
        remaining_values = (
            (fields[1], None) if field_count == 2 else (csv_record(fields[1:]), record)
        )
        expected.append(("a.csv", fields[0], *remaining_values))
    assert_same_rows(
        write_and_read(
            session_with_block_size(spark, 1000), tmp_path, {"a.csv": content}
        ),
        expected,
    )

    wholetext_records_df = csv_records.stream_records(
        spark.read.text(str(tmp_path), wholetext=True), ["x", "y"]
    )
    assert (
        collect_tuples(csv_records.split_fields(wholetext_records_df, ["x", "y"]))
        == expected
    )


def test_field_count_mismatch_is_detected_despite_column_pruning(spark, tmp_path):
    records_df = write_and_read(spark, tmp_path, {"a.csv": "x,y\n1\n2,b\n3,c,\n"})
    assert collect_tuples(records_df, "x", MALFORMED) == [
        ("1", "1"),
        ("2", None),
        ("3", "3,c,"),
    ]
    assert collect_tuples(
        csv_records.filter_well_formed(records_df), FILE_NAME, "x"
    ) == [("a.csv", "2")]
