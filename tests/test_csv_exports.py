"""Test reading and writing CSV exports with synthetic records, some deliberately malformed."""

from __future__ import annotations

import csv
import random

import pytest

from starreel.plans import load, staging
from starreel.schema import EXPORT_LINES, FACTS, SOURCE_COLUMNS, STAGING
from starreel.sources.csv_exports import (
    read_exports,
    read_exports_by_header,
    read_mixed_exports,
    write_exports,
)
from tests.support.awkward import csv_line
from tests.support.tables import make_dataframe, sorted_rows

HEADER = ",".join(SOURCE_COLUMNS)

READERS = {
    "by position": read_exports,
    "by header": lambda spark, path: read_exports_by_header(spark, path)[0],
    "whole files": lambda spark, path: read_exports(spark, path, whole_files=True),
    "mixed": lambda spark, path: read_mixed_exports(spark, path)[0],
}


def export(exports_dir, file_name: str, *lines: str, end: str = "\r\n") -> str:
    exports_dir.mkdir(exist_ok=True)
    (exports_dir / file_name).write_bytes(
        "".join(line + end for line in lines).encode()
    )
    return str(exports_dir)


@pytest.mark.parametrize("reader", READERS)
def test_handles_empty_null_missing_and_extra_fields(spark, tmp_path, reader):
    lines = [
        's1,,"",\\N,"\\N", a ,2019,,,,',
        "s2,,",
        's3,a,"b,c",d,e,f,20x9,g,h,i,,k,l',
    ]
    records_df = READERS[reader](
        spark, export(tmp_path, "a.csv", "\ufeff" + HEADER, *lines)
    )
    assert sorted_rows(records_df, *SOURCE_COLUMNS) == [
        ("s1", "", "", None, None, " a ", 2019, "", "", "", ""),
        ("s2", "", "", *[None] * 8),
        ("s3", "a", "b,c", "d", "e", "f", None, "g", "h", "i", ""),
    ]


@pytest.mark.parametrize("reader", READERS)
def test_preserves_arbitrary_text_across_input_splits(
    shuffling_spark, tmp_path, reader
):
    rng = random.Random(3)
    records = [
        [
            "".join(rng.choices('aé🎬 ,""\n\t#\'\\', k=rng.randint(0, 6)))
            for _ in SOURCE_COLUMNS
        ]
        for _ in range(1500)
    ]
    for year, record in enumerate(records):
        record[SOURCE_COLUMNS.index("release_year")] = year - 5
    lines = [
        csv_line(record, rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]))
        for record in records
    ]
    shuffling_spark.conf.set("spark.sql.files.maxPartitionBytes", "9000")
    records_df = READERS[reader](
        shuffling_spark, export(tmp_path, "a.csv", HEADER, *lines)
    )
    expected = [(record_no, *record) for record_no, record in enumerate(records, 1)]
    assert sorted_rows(records_df, "record_no", *SOURCE_COLUMNS) == expected


def test_source_ordinals_follow_binary_file_name_order(spark, tmp_path):
    for file_name in ("b.csv", "a+b 1%.csv", "B.csv"):
        export(tmp_path, file_name, HEADER, "first", "second")
    records_df = read_exports(spark, export(tmp_path, "a.csv", HEADER))
    assert sorted_rows(
        records_df.filter("record_no = 2"), "src_ord", "file_name", "show_id"
    ) == [
        (2, "B.csv", "second"),
        (4, "a+b 1%.csv", "second"),
        (6, "b.csv", "second"),
    ]


def test_whole_file_mode_accepts_lf_and_crlf(spark, tmp_path):
    export(tmp_path, "unix.csv", HEADER, "s1,Movie,One", "s2,Movie,Two", end="\n")
    exports_dir = export(tmp_path, "windows.csv", HEADER, 's3,Movie,"Th\r\nree"')
    titles = sorted_rows(
        read_exports(spark, exports_dir, whole_files=True), "src_ord", "title"
    )
    assert titles == [(1, "One"), (2, "Two"), (3, "Th\nree")]


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_reassembles_multiline_records_across_splits_with_lf_or_crlf(
    shuffling_spark, tmp_path, end
):
    texts = ["plain", "a\nb", 'a\n\n"b"\r\nc\n', "spans whole splits\n" * 150, "\n"] * 4
    lines = [
        csv_line([f"s{n}", text, text], csv.QUOTE_MINIMAL)
        for n, text in enumerate(texts)
    ]
    shuffling_spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    exports_dir = export(tmp_path, "a.csv", HEADER, *lines[:7], "", *lines[7:], end=end)
    records_df, files_df = read_mixed_exports(shuffling_spark, exports_dir)
    expected = [(record_no, text, text) for record_no, text in enumerate(texts, 1)]
    assert sorted_rows(records_df, "record_no", "type", "title") == expected
    assert sorted_rows(files_df) == [("a.csv", True, 20, 20, 0)]


@pytest.mark.parametrize("last", ["s3,Movie,Three", 's3,Movie,7" Single'])
def test_unescaped_quote_raises_instead_of_merging_records(spark, tmp_path, last):
    exports_dir = export(
        tmp_path, "a.csv", HEADER, 's1,Movie,12" Mix', "s2,Movie,Two", last, end="\n"
    )
    with pytest.raises(Exception, match="a.csv has a stray quote"):
        read_mixed_exports(spark, exports_dir)


@pytest.mark.parametrize("records", [2, 500])
@pytest.mark.parametrize("reader", ["by position", "by header"])
def test_rejects_lf_line_endings_regardless_of_file_size(
    spark, tmp_path, reader, records
):
    exports_dir = export(
        tmp_path, "unix.csv", HEADER, *["s1,Movie,One"] * records, end="\n"
    )
    with pytest.raises(Exception, match="unix.csv has no CRLF"):
        READERS[reader](spark, exports_dir)


@pytest.mark.parametrize("reader", READERS)
def test_file_with_only_a_long_header_returns_no_rows(spark, tmp_path, reader):
    exports_dir = export(tmp_path, "a.csv", f'{HEADER},"two\nlines",{"x" * 5000}')
    assert READERS[reader](spark, exports_dir).isEmpty()


@pytest.mark.parametrize("records", [[], ["s1,Podcast,One"]])
def test_exports_without_facts_do_not_overwrite_populated_warehouse(
    spark, store, tmp_path, records
):
    store.replace({FACTS: make_dataframe(spark, FACTS, [(1, 1)])})
    with pytest.raises(load.EmptyImportError):
        load.load_exports(
            spark, export(tmp_path / "in", "a.csv", HEADER, *records), store.location
        )
    assert store.read(FACTS).count() == 1


def test_partitions_by_line_count_despite_gaps_in_line_ids(spark, tmp_path):
    lines = [(n, "a.csv", "s") for n in [*range(39), 10**15]]
    write_exports(
        make_dataframe(spark, EXPORT_LINES, lines), str(tmp_path), lines_per_part=10
    )
    line_counts = [
        file.read_bytes().count(b"\r\n")
        for file in tmp_path.glob("export=*/part=*/part-*")
    ]
    assert sorted(line_counts) == [10, 11, 11, 11]


@pytest.mark.parametrize("reader", READERS)
def test_partitioned_export_reads_back_as_single_file(spark, tmp_path, reader):
    lines = [(0, "big one.csv", HEADER)] + [
        (n * n, "big one.csv", f"s{n}") for n in range(1, 120)
    ]
    write_exports(
        make_dataframe(spark, EXPORT_LINES, lines[::-1]),
        str(tmp_path),
        lines_per_part=10,
    )
    assert len(list(tmp_path.glob("export=*/part=*"))) == 12
    records_df = READERS[reader](spark, str(tmp_path)).select(
        "record_no", "file_name", "show_id"
    )
    assert sorted_rows(records_df) == [
        (n, "big one.csv", f"s{n}") for n in range(1, 120)
    ]


def test_maps_columns_by_name_and_reports_schema_drift(store, tmp_path):
    export(tmp_path / "in", "plain.csv", HEADER, "s1,Movie,One")
    exports_dir = export(
        tmp_path / "in", "odd.csv", 'TITLE,"cast",Show_Id,title', "Two,Bo,s2,Other"
    )
    staging.import_exports_by_header(store, exports_dir)
    assert sorted_rows(store.read(STAGING), "show_id", "type", "title") == [
        ("s1", "Movie", "One"),
        ("s2", None, "Two"),
    ]
    missing_columns = [
        name for name in SOURCE_COLUMNS if name not in ("show_id", "title")
    ]
    assert sorted_rows(store.read(staging.DRIFTED_FILES)) == [
        ("odd.csv", ["cast"], missing_columns)
    ]
