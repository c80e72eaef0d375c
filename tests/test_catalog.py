"""Test catalog ingestion. The listings and malformed records defined here are synthetic."""

import csv
import io
import json

import pyarrow.parquet as pq
import pytest

from tallyworks.plans.catalog import attributes, jobs, queries
from tallyworks.plans.catalog.listings import (
    CATALOG,
    LISTING_SCHEMA,
    expensive_listings,
)
from tallyworks.sources import files
from tallyworks.sources.schemas import DOUBLE, TEXT
from tallyworks.sources.tables import Warehouse
from tests.support import (
    assert_same_rows,
    list_data_files,
    get_physical_plan,
    raw_frame,
    collect_tuples,
    narrow_key_range_session,
    write_csv_file,
)


def make_listings(*rows):
    return [{"product_id": product_id, "title": title} for product_id, title in rows]


def typed(text, field):
    if not text or field.dataType == TEXT:
        return text or None
    return float(text) if field.dataType == DOUBLE else int(text)


def test_folder_scan_matches_python_csv_reader(spark, data_root, tmp_path):
    accepted, rejected = [], []
    for file in pq.read_table(
        data_root / "sf0.01" / "catalog_files.parquet"
    ).to_pylist():
        name, content = file["file_name"], file["content"]
        (tmp_path / name).write_bytes(content.encode())
        records = list(filter(None, csv.reader(io.StringIO(content, newline=""))))
        for record in records[1:] if name.endswith(".csv") else []:
            if len(record) == len(LISTING_SCHEMA):
                accepted.append((name, *map(typed, record, LISTING_SCHEMA)))
            else:
                rejected.append((name, record[0]))

    assert accepted and rejected
    assert_same_rows(queries.catalog_folder_scan(spark, str(tmp_path)), accepted)
    rejected_df = queries.catalog_rejected_records(spark, str(tmp_path))
    assert_same_rows(rejected_df.drop("record"), rejected)


def test_unparseable_numbers_become_null_without_rejecting_record(spark, tmp_path):
    row = {
        "product_id": "x",
        "rating": "good",
        "ratings_count": "1.5",
        "discount": " 7 ",
    }
    write_csv_file(tmp_path / "a.csv", CATALOG, [row], line_end="\r\n")
    scanned_df = queries.catalog_folder_scan(spark, str(tmp_path))
    assert collect_tuples(scanned_df, *row, "category") == [
        (None, None, None, 7.0, None)
    ]


def test_infers_schema_from_well_formed_records_across_files(spark, tmp_path):
    header = "id,price.net,brand,unused"
    (tmp_path / "a.csv").write_bytes(f"{header}\r\n1,5,7,\r\nslipped,x\r\n".encode())
    (tmp_path / "b.csv").write_bytes(f"{header}\n-2,699.0,NA,\n,,,\n".encode())
    assert collect_tuples(queries.csv_schema_inference(spark, str(tmp_path))) == [
        ("id", 1, "integer", 2),
        ("price.net", 2, "fractional", 2),
        ("brand", 3, "text", 2),
        ("unused", 4, "text", 0),
    ]


def test_folder_without_csv_files_has_no_listings_or_columns(spark, tmp_path):
    (tmp_path / "notes.md").write_text("nothing today")
    assert collect_tuples(queries.catalog_folder_scan(spark, str(tmp_path))) == []
    assert collect_tuples(queries.csv_schema_inference(spark, str(tmp_path))) == []


def test_fills_missing_values_before_deduplicating(spark, tmp_path):
    catalog_df = raw_frame(
        spark, CATALOG, make_listings((1, None), (1, ""), (1, "Unknown"), (1, "NA"))
    )
    assert jobs.export_clean_catalog(catalog_df, str(tmp_path)) == jobs.CatalogExport(
        2, 2
    )


def test_price_filter_is_pushed_down_unless_fill_value_matches(spark, data_root):
    expensive_df = queries.expensive_listings(spark, str(data_root / "sf0.001"))
    assert "GreaterThan(initial_price,1000.0)" in get_physical_plan(expensive_df)

    null_price_df = raw_frame(spark, CATALOG, make_listings((1, "free")))
    assert collect_tuples(expensive_listings(null_price_df, above=-1)) == [
        ("free", 0.0, 0.0, "Unknown")
    ]


def test_upsert_replaces_product_from_last_file_after_interruption(
    spark, tmp_path, warehouse, monkeypatch
):
    existing_rows = make_listings(
        (1, "old"), (1, "older"), (2, ""), (2, None), (2, "other")
    )
    jobs.store_catalog(raw_frame(spark, CATALOG, existing_rows), warehouse)
    landing_dir = tmp_path / "landing"
    write_csv_file(
        landing_dir / "10.csv",
        CATALOG,
        make_listings((1, "outdated"), (3, "new"), (None, "?")),
    )
    write_csv_file(
        landing_dir / "9.csv", CATALOG, make_listings((1, "a"), (1, "a"), (1, "b"))
    )

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "touch", raise_interrupted)
        jobs.apply_delivery(str(landing_dir), warehouse)

    expected = [
        (1, "a", "updated"),
        (1, "b", "updated"),
        (2, None, "kept"),
        (2, "other", "kept"),
    ]
    for action in ("inserted", "updated"):
        merged_df = jobs.apply_delivery(str(landing_dir), warehouse)
        assert_same_rows(
            merged_df.select("product_id", "title", "merge_action"),
            [*expected, (3, "new", action)],
        )


def test_single_product_upsert_rewrites_one_partition(spark, tmp_path):
    warehouse = Warehouse(narrow_key_range_session(spark), str(tmp_path / "out"))
    existing_rows = [(product_id, "old") for product_id in range(80)]
    jobs.store_catalog(
        raw_frame(warehouse.spark, CATALOG, make_listings(*existing_rows)), warehouse
    )
    table_dir = tmp_path / "out" / "catalog" / CATALOG / "rows"
    files_before = list_data_files(table_dir)

    write_csv_file(tmp_path / "landing" / "1.csv", CATALOG, make_listings((79, "new")))
    merged_df = jobs.apply_delivery(str(tmp_path / "landing"), warehouse)

    assert {file.parent.name for file in files_before ^ list_data_files(table_dir)} == {
        "part=7"
    }
    assert_same_rows(
        merged_df.select("product_id", "title"), [*existing_rows[:-1], (79, "new")]
    )


def test_flattens_json_into_attributes_and_quarantines_malformed_cells(
    spark, warehouse
):
    malformed_cells = [
        '{"a": 1} x',
        '{"a": 1}]',
        "[1],[2]",
        '"text"',
        "7",
        "null",
        "{'a': 1}",
        "[1,",
        " ",
    ]
    sizes = ' [{"a": 1, "a": " \\u00e9\\"", "b": null, "c": {"d": [10]}}, {}, "", null, true]'
    specifications = (
        '[{"specification_name": "Fit", "specification_value": 5}, {"x": 1}, {}]'
    )
    rows = [
        *[{"product_id": 1, "sizes": sizes, "product_specifications": specifications}]
        * 2,
        {"product_id": 1, "best_offer": '{"off": 100}', "videos": "[]", "sizes": ""},
        *[{"product_id": 2, "sizes": cell} for cell in malformed_cells],
    ]
    attributes.save_attributes(raw_frame(spark, CATALOG, rows), warehouse)
    assert_same_rows(
        warehouse.table("catalog", "attributes").read().drop("product_id"),
        [
            ("sizes", 1, "a", ' é"'),
            ("sizes", 1, "b", None),
            ("sizes", 1, "c", '{"d":[10]}'),
            ("sizes", 3, None, ""),
            ("sizes", 4, None, None),
            ("sizes", 5, None, "true"),
            ("product_specifications", 1, "Fit", "5"),
            ("product_specifications", 2, None, None),
            ("best_offer", 1, "off", "100"),
        ],
    )
    malformed_df = warehouse.table("catalog", "malformed_cells").read()
    assert_same_rows(malformed_df, [(2, "sizes", cell) for cell in malformed_cells])


def test_sample_attributes_match_python_json_parser(spark, data_root):
    def extract_attributes(column, element):
        if not isinstance(element, dict):
            return [(None, element)]
        if element and column == attributes.SPECIFICATIONS:
            return [
                (element.get("specification_name"), element.get("specification_value"))
            ]
        return element.items()

    def try_parse_json(text):
        try:
            return json.loads(text, parse_int=float)
        except (TypeError, ValueError):
            return text

    expected = set()
    for row in pq.read_table(data_root / "sf0.01" / f"{CATALOG}.parquet").to_pylist():
        for column in attributes.JSON_COLUMNS:
            cell = try_parse_json(row[column])
            for position, element in enumerate(
                {dict: [cell], list: cell}.get(type(cell), []), 1
            ):
                for name, value in extract_attributes(column, element):
                    text = json.dumps(try_parse_json(value), sort_keys=True)
                    expected.add((row["product_id"], column, position, name, text))

    actual = collect_tuples(
        queries.catalog_attributes(spark, str(data_root / "sf0.01"))
    )
    actual = [
        (*key, json.dumps(try_parse_json(value), sort_keys=True))
        for *key, value in actual
    ]
    assert_same_rows(actual, expected)
