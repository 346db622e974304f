"""Test reading CSV exports, POS lines and sales history. All lines, valid or not, are synthetic."""

import itertools

import pytest
from pyspark.sql import functions as F

from shelfcast.plans import sql
from shelfcast.schemas import TABLE_SCHEMAS
from shelfcast.session import empty_frame
from shelfcast.sources import csv_exports
from shelfcast.sources.csv_exports import (
    HEADER,
    filter_malformed,
    read_csv_files,
    filter_well_formed,
)
from shelfcast.sources.history import CsvSource, TableSource, load_first_usable
from shelfcast.sources.streams import stream_lines
from shelfcast.sources.tables import read_table
from shelfcast.sources.till_lines import parse_till_lines
from tests.helpers import (
    INF,
    NAN,
    assert_matches_sql,
    assert_rows,
    day,
    append_parquet_file,
    make_df,
    history,
    collect_rows,
    second,
)


def test_csv_round_trip_preserves_families_and_quantities(spark, tmp_path):
    chars = ["", "a", " ", ",", '"', "\\", "\t", "#", "é", "🥐"]
    families = {"".join(parts) for parts in itertools.product(chars, repeat=3)} - {""}
    quantities = itertools.cycle([0.125, -3.0, 1e7, 1.5e-9, 1e300, NAN, INF, None])
    rows = [(day(1), 1, name, next(quantities), None) for name in [*families, None]]
    sales = history(spark, rows)
    csv_exports.publish_csv(sales, str(tmp_path))
    assert_rows(
        filter_well_formed(read_csv_files(spark, str(tmp_path))), collect_rows(sales)
    )


def test_csv_files_and_archived_lines_are_validated_consistently(
    spark, awkward_dir, tmp_path
):
    export_dir = str(tmp_path / "export")
    csv_exports.restore_files(
        read_table(spark, awkward_dir, "sales_csv_lines"), export_dir
    )
    parsed_df = read_csv_files(spark, export_dir)
    columns = "id, sale_date, store_nbr, family, sales, onpromotion"
    valid_sql = (
        f"WITH {sql.CSV_ROWS} SELECT {columns} FROM csv_rows WHERE reason IS NULL"
    )
    malformed_sql = f"WITH {sql.CSV_ROWS} SELECT reason, line FROM csv_rows WHERE reason IS NOT NULL"
    assert_matches_sql(filter_well_formed(parsed_df), valid_sql, awkward_dir)
    assert_matches_sql(filter_malformed(parsed_df), malformed_sql, awkward_dir)
    assert filter_well_formed(parsed_df).count() == len(
        collect_rows(filter_well_formed(parsed_df))
    )


def test_very_wide_csv_line_is_rejected_for_field_count(spark, tmp_path):
    lines = make_df(spark, "line string", [("," * 50_000,)])
    export_dir = str(tmp_path / "export")
    csv_exports.restore_files(lines, export_dir)
    for parsed_df in (
        csv_exports.parse_csv_lines(lines),
        read_csv_files(spark, export_dir),
    ):
        assert collect_rows(parsed_df, "reason") == [("field_count",)]


def test_mismatched_csv_header_raises(spark, tmp_path):
    swapped_header = "store_nbr,date,id,family,sales,onpromotion"
    (tmp_path / "a.csv").write_text(f"{swapped_header}\n1,2017-07-01,2,A,3,0")
    with pytest.raises(Exception, match="header does not conform"):
        read_csv_files(spark, str(tmp_path)).count()


def test_invalid_pos_field_does_not_affect_other_fields(spark):
    prefix = (
        '{"timestamp": "2017-08-16T10:00:00", "product_id": "P\\u00e9", "store_id": ""'
    )
    truncated_lines = (prefix + ', "sales": 7', prefix + ', "sales": "7"')
    valid_fields = (second(0), "Pé", "")
    expected = [
        (prefix + ', "sales": -2147483648}', *valid_fields, -(2**31), "ok"),
        (
            prefix + ', "sales": 1, "till": {"sales": 9, "sales": 8}}',
            *valid_fields,
            1,
            "ok",
        ),
        *[
            (prefix + f', "sales": {units}}}', *valid_fields, None, "no_sales")
            for units in (
                '"7"',
                "7.5",
                "7.0",
                "7e0",
                "true",
                "2147483648",
                "null",
                "[7]",
                "{}",
            )
        ],
        ('{"timestamp": "later", "sales": 4}', None, None, None, 4, "no_timestamp"),
        (
            ' {"sales": 4, "timestamp": "2017-08-16T10:00:00Z"}',
            second(0),
            None,
            None,
            4,
            "no_id",
        ),
        *[
            (line, None, None, None, None, "not_object")
            for line in (*truncated_lines, f"[{prefix}}}]", "", "null")
        ],
    ]
    assert_rows(
        parse_till_lines(make_df(spark, "line string", [row[:1] for row in expected])),
        expected,
    )


def test_history_loads_from_first_usable_source(spark, tmp_path):
    table = tmp_path / "table"
    csv = tmp_path / "all.csv"
    small_csv = tmp_path / "one.csv"
    sources = [
        TableSource("table", str(table)),
        CsvSource("csv", str(csv)),
        CsvSource("small_csv", str(small_csv)),
    ]

    def load_source_and_total():
        source, df = load_first_usable(spark, sources)
        assert df.dtypes == empty_frame(spark, TABLE_SCHEMAS["sales_history"]).dtypes
        return source, df.agg(F.sum("sales")).first()[0]

    assert load_source_and_total() == ("none", None)
    small_csv.write_text(f"{HEADER}\r\n1,2017-07-01,1,TEA,1.5,0\r\n")
    append_parquet_file(table, "sales_history", [])
    assert load_source_and_total() == ("small_csv", 1.5)
    csv.write_text(f"{HEADER}\n")
    assert load_source_and_total() == ("csv", None)
    append_parquet_file(table, "sales_history", [(1, day(1), 1, "TEA", 7.0, 0)])
    assert load_source_and_total() == ("table", 7.0)


def test_unknown_stream_source_format_raises(spark):
    with pytest.raises(ValueError, match="unknown source format"):
        stream_lines(spark, "somewhere", "fax")
