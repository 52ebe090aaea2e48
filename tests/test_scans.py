"""Tests for reading an extract from Parquet, CSV or Excel files in source order."""

from __future__ import annotations

import pytest

from stockwright import InputError
from stockwright.sources.deliveries import select_latest_files, scan_deliveries
from stockwright.sources.scans import scan_csv, scan_parquet, scan_workbooks
from tests.export_files import EDGE_CASE_STRINGS, csv_file, workbook
from tests.tables import collect_in_source_order, values, write_tables


def test_large_csv_is_split_and_preserves_row_order(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "4000")
    codes = [f'{n};"' for n in range(3000)]
    for file_name, file_codes in {"a.csv": codes[:500], "b.csv": codes[500:]}.items():
        (tmp_path / file_name).write_bytes(
            csv_file(["Material"], *[[code] for code in file_codes])
        )
    for multiline in (True, False):
        df = scan_csv(session, str(tmp_path), multiline)
        assert values(df, "row_seq", "Material") == list(enumerate(codes, start=1))
        # Each parsing task writes one staging file.
        assert len(df.inputFiles()) > 6


def test_csv_headers_and_line_endings_are_detected_per_file(spark, tmp_path):
    files = [
        b"A;B;\n1;2;\n",
        b"B;A;\r\n4;3;\r\n",
        b'A;"C\nD"\n5;"x\ny"\n',
        b"B\r\n6\n7\r\n",
    ]
    for index, content in enumerate(files):
        (tmp_path / f"{index} [100%].csv").write_bytes(content)
    df = scan_csv(spark, str(tmp_path))
    rows = collect_in_source_order(df, "A", "B")
    assert rows == [("1", "2"), ("3", "4"), ("5", None), (None, "6"), (None, "7")]
    assert collect_in_source_order(df, "C\nD")[2] == "x\ny"
    (tmp_path / "empty.csv").touch()
    with pytest.raises(InputError, match="no header row in .*empty.csv"):
        scan_csv(spark, str(tmp_path))


@pytest.mark.parametrize("record_end", ["\n", "\r\n"])
@pytest.mark.parametrize("left_out", ["", "\r\n"])
def test_edge_case_strings_round_trip_through_csv(
    spark, tmp_path, record_end, left_out
):
    texts = [text for text in EDGE_CASE_STRINGS if not set(text) & set(left_out)]
    rows = [("Material", "Material"), *zip(texts, reversed(texts))]
    records = [csv_file(row).decode("utf-8-sig").removesuffix("\r\n") for row in rows]
    (tmp_path / "a.csv").write_bytes(
        record_end.join([*records, "", ""]).encode("utf-8-sig")
    )
    assert (
        collect_in_source_order(
            scan_csv(spark, str(tmp_path)), "Material", "Material_2"
        )
        == rows[1:]
    )


def test_pads_short_records_and_rejects_extra_fields(spark, tmp_path):
    (tmp_path / "short.csv").write_bytes(b"A;B\r\n1\r\n")
    assert values(scan_csv(spark, f"{tmp_path}/short.csv"), "A", "B") == [("1", None)]
    for content in (b"A;B\n1;2;3\n", b'A;B\r\n"1\n";2\n3;4\r\n'):
        (tmp_path / "long.csv").write_bytes(content)
        with pytest.raises(InputError, match="more fields"):
            scan_csv(spark, f"{tmp_path}/long.csv")


def test_scan_parquet_adds_missing_row_seq(spark, tmp_path):
    rows = [{"material": code} for code in "cab"]
    data_dir = write_tables(tmp_path, ["item_list.row_seq"], item_list=rows)
    df = scan_parquet(spark, f"{data_dir}/item_list.parquet")
    assert collect_in_source_order(df, "material") == list("cab")


def test_scan_workbooks_unions_files_and_raises_on_corrupt_file(spark, tmp_path):
    (tmp_path / "b.xlsx").write_bytes(workbook(["Plant", "Material"], ["P2", "M2"]))
    (tmp_path / "a.xlsx").write_bytes(
        workbook(["Material", "Plant"], ["M9", "P1"], ["M1"])
    )
    df = scan_workbooks(spark, str(tmp_path))
    assert collect_in_source_order(df, "Material", "Plant") == [
        ("M9", "P1"),
        ("M1", None),
        ("M2", "P2"),
    ]
    # Simulate a corrupt workbook.
    (tmp_path / "c.xlsx").write_bytes(b"PK")
    with pytest.raises(InputError, match="c.xlsx"):
        scan_workbooks(spark, str(tmp_path))


def test_scan_deliveries_includes_empty_files(spark, tmp_path):
    (tmp_path / "north 100%+").mkdir()
    (tmp_path / "north 100%+/stock.csv").write_bytes(b"Material")
    (tmp_path / "north 100%+/orders.csv").touch()
    actual = values(
        scan_deliveries(spark, str(tmp_path)), "folder", "file_name", "file_bytes"
    )
    assert actual == [
        ("north 100%+", "orders.csv", b""),
        ("north 100%+", "stock.csv", b"Material"),
    ]


def test_same_folder_name_under_different_parents_yields_distinct_sites(
    spark, tmp_path
):
    for region in ("north", "south"):
        (tmp_path / region / "plant1").mkdir(parents=True)
        (tmp_path / region / "plant1/stock.csv").write_bytes(b"Material")
    latest_files_df = select_latest_files(scan_deliveries(spark, f"{tmp_path}/"))
    assert values(latest_files_df, "folder") == ["north/plant1", "south/plant1"]
