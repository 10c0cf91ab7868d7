import shutil
from datetime import date
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import spark_partition_id

from gasalloc.periods import Period
from gasalloc.sources import readers, schemas
from gasalloc.sources.csv_checks import MalformedCsvError
from gasalloc.sources.inputs import Inputs
from gasalloc.sources.scans import MissingColumnsError, scan_csv, scan_table
from gasalloc.sources.sinks import publish_csv
from gasalloc.sources.tables import (
    BatchLog,
    CorruptTableError,
    KeyedTable,
    VersionedTable,
    list_superseded_folders,
)
from tests.hostile import EDGE_CASE_STRINGS
from tests.tables import point, collect_sorted_tuples, write_csv_file


def test_csv_resolves_columns_by_name_and_preserves_leading_zeros(spark, tmp_path):
    header = ["Note", "ZONA_CLIMATICA", "Station_Fisica", "station"]
    path = write_csv_file(
        tmp_path / "stations.csv",
        header,
        [('a "note", with a comma', "05", "NA", "007")],
    )
    assert collect_sorted_tuples(Inputs(spark, stations_path=path).stations()) == [
        ("007", None, "05")
    ]


@pytest.mark.parametrize(
    "note", ["two\nlines", "\n", "a\r\n\r\nb", 'x\n1,""2,3\n"', "ends with a break\n"]
)
@pytest.mark.parametrize("position", [0, 1, 2])
def test_csv_supports_multiline_fields(spark, tmp_path, note, position):
    header, *rows = (
        [*row[:position], extra_field, *row[position:]]
        for row, extra_field in [
            (["vat_id", "company"], "note"),
            (["11", "parent"], note),
            (["22", "affiliate"], ""),
        ]
    )
    companies_df = Inputs(
        spark, companies_path=write_csv_file(tmp_path / "companies.csv", header, rows)
    ).companies()
    assert collect_sorted_tuples(companies_df, "company") == [
        ("affiliate",),
        ("parent",),
    ]


# These records are synthetic and intentionally malformed.
@pytest.mark.parametrize(
    "broken",
    [
        "2,affiliate",
        "2,affiliate,x,y",
        '2,affiliate,"open',
        '2,affiliate,"',
        '2,"open,x\n3,"open,x',
        '2,"affiliate"x,y',
        '2,affiliate,"two\nlines"\n3,affiliate',
    ],
)
def test_malformed_csv_record_raises_regardless_of_selected_columns(
    spark, tmp_path, broken
):
    (tmp_path / "companies.csv").write_text(
        f"vat_id,company,note\n1,parent,\n{broken}\n4,affiliate,\n"
    )
    with pytest.raises(MalformedCsvError, match="companies.csv"):
        scan_csv(spark, str(tmp_path / "companies.csv"), schemas.COMPANIES).select(
            "vat_id"
        ).count()


def test_csv_without_multiline_fields_remains_splittable(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    (tmp_path / "batch=1").mkdir()
    lines = '1,parent,"a, ""b"""\r\n\r\n2,affiliate,5" pipe\r\n' * 100
    (tmp_path / "batch=1" / "companies.csv").write_text(
        f'\ufeff"vat_id",company,note\r\n{lines}'
    )
    companies_df = scan_csv(session, str(tmp_path), schemas.COMPANIES)
    assert (
        companies_df.count() == 200
        and companies_df.select(spark_partition_id()).distinct().count() > 3
    )


def test_missing_columns_error_lists_column_names(spark, tmp_path):
    path = write_csv_file(tmp_path / "stations.csv", ["station"], [("1",)])
    with pytest.raises(MissingColumnsError, match="station_fisica, zona_climatica"):
        scan_csv(spark, path, schemas.STATIONS)


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(ValueError, match="weather_feed"):
        Inputs.in_folder(spark, str(tmp_path)).feed()


def test_mismatched_headers_raise_instead_of_misaligning_columns(spark, tmp_path):
    write_csv_file(tmp_path / "a.csv", ["vat_id", "company"], [("1", "parent")])
    write_csv_file(tmp_path / "b.csv", ["company", "vat_id"], [("affiliate", "2")])
    with pytest.raises((PySparkException, Py4JJavaError), match="header"):
        scan_table(spark, str(tmp_path), schemas.COMPANIES).collect()


def test_numeric_codes_in_parquet_are_cast_to_strings(spark, tmp_path):
    schema = "PDR double, Station double, piva long, trattamento string, profilo string, consumo_annuo int"
    spark.createDataFrame(
        [(12345678901234.0, 101.0, 11, "Y", "C1", 5)], schema
    ).write.parquet(str(tmp_path / "x"))
    assert collect_sorted_tuples(
        Inputs(spark, snapshot_path=str(tmp_path / "x")).snapshot()
    ) == [("12345678901234", "101", "00000000011", "Y", "C1", 5.0, "Y")]


def test_reads_only_profile_years_overlapping_window(spark, tmp_path):
    write_csv_file(tmp_path / "2022" / "p.csv", ["unusable"], [])
    write_csv_file(
        tmp_path / "2023" / "p.csv",
        ["PROFILO", "DATE", "C_WKR", "C_CONST"],
        [("C1", "2023-12-31", 1, 2)],
    )
    write_csv_file(
        tmp_path / "2024" / "p.csv",
        ["c_const", "c_wkr", "giorno", "profilo"],
        [(4, 3, "20240101", "T1")],
    )
    inputs = Inputs(spark, profiles_path=str(tmp_path))
    assert collect_sorted_tuples(
        inputs.profiles(Period.parse("2023-12-31", "2024-01-01"))
    ) == [
        ("C1", date(2023, 12, 31), "2023-12", 1.0, 2.0, "C"),
        ("T1", date(2024, 1, 1), "2024-01", 3.0, 4.0, "T"),
    ]


def test_quarantines_only_non_null_unparseable_dates(make_inputs):
    inputs = make_inputs(
        delivery_points=[
            point("1", last="NA"),
            point("2", last="20240230"),
            point("3", first="soon"),
        ]
    )
    assert collect_sorted_tuples(
        readers.find_invalid_validity_dates(inputs.raw_points()), "pdr"
    ) == [("2",), ("3",)]
    assert inputs.points().count() == 3


def test_csv_round_trip_is_lossless(spark, tmp_path):
    texts = [*EDGE_CASE_STRINGS, None, '"', '""', "\r", "\n", "\\", " ", "\t", "null"]
    numbers = [0.1 + 0.2, 5e-324, 1.7976931348623157e308, float("-inf"), None]
    rows = [
        (text, number, day, "202401")
        for text in texts
        for number in numbers
        for day in (date.min, date.max, None)
    ]
    df = spark.createDataFrame(
        rows, "code string, smc double, gas_day date, month string"
    )
    assert collect_sorted_tuples(
        publish_csv(df, str(tmp_path / "out"), ["month"])
    ) == collect_sorted_tuples(df)


def test_overwrite_removes_stale_partitions(spark, tmp_path):
    months_df = spark.createDataFrame(
        [(1, "202401"), (2, "202402")], "n int, month string"
    )
    publish_csv(months_df, str(tmp_path / "out"), ["month"])
    assert collect_sorted_tuples(
        publish_csv(months_df.where("n = 2"), str(tmp_path / "out"), ["month"])
    ) == [(2, "202402")]
    assert publish_csv(months_df.limit(0), str(tmp_path / "out"), ["month"]).isEmpty()


@pytest.mark.parametrize(
    ("kind", "expected"), [(VersionedTable, [(3,)]), (BatchLog, [(1,), (3,)])]
)
def test_commits_are_atomic_and_idempotent(spark, tmp_path, kind, expected):
    kind(spark, str(tmp_path)).commit(spark.range(1, 2))
    kind(spark, str(tmp_path)).commit(spark.range(2, 3))
    Path(tmp_path, "0000000001", "_COMMITTED").unlink()
    table = kind(spark, str(tmp_path))
    assert collect_sorted_tuples(table.read()) == [(1,)]
    table.commit(spark.range(3, 4), 1)
    table.commit(spark.range(4, 5), 1)
    assert collect_sorted_tuples(table.read()) == expected


def test_compaction_preserves_keyed_table_contents(spark, tmp_path):
    def sum_by_id(df):
        return df.groupBy("id").sum("n").toDF("id", "n")

    for batch_id in (0, 1, 1, 2, 3, 4):
        table = KeyedTable(spark, str(tmp_path), sum_by_id, compact_every=2)
        table.upsert(spark.range(2).selectExpr("id", "1L AS n"), batch_id)
        assert collect_sorted_tuples(table.read()) == [
            (0, batch_id + 1),
            (1, batch_id + 1),
        ]
    assert VersionedTable(spark, str(tmp_path / "base")).numbers() == [1, 3]


def test_rows_written_grow_linearly_with_batch_count(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), compact_every=2, sort_by=["id"])
    num_batches = 24
    batch_size = 5000
    for batch_id in range(num_batches):
        table.upsert(
            spark.range(
                batch_id * batch_size, (batch_id + 1) * batch_size, numPartitions=1
            ),
            batch_id,
        )
    assert table.read().count() == num_batches * batch_size
    assert (
        spark.read.parquet(str(tmp_path), recursiveFileLookup=True).count()
        <= 3 * num_batches * batch_size
    )


@pytest.mark.parametrize("lost", [0, 1])
def test_batch_log_with_missing_folder_raises_on_read(spark, tmp_path, lost):
    for batch_id in {0, 1, 2} - {lost}:
        BatchLog(spark, str(tmp_path)).commit(spark.range(1), batch_id)
    with pytest.raises(CorruptTableError, match=f"000000000{lost}"):
        BatchLog(spark, str(tmp_path)).read()


def test_pruning_superseded_folders_preserves_table_contents(spark, tmp_path):
    def open_tables(root):
        keyed_table = KeyedTable(spark, f"{root}/job/keyed", compact_every=2)
        return (
            VersionedTable(spark, f"{root}/job/versions"),
            BatchLog(spark, f"{root}/job/log"),
            keyed_table,
        )

    versioned_table, batch_log, keyed_table = open_tables(tmp_path / "whole")
    for i in range(3):
        for write_batch in (
            versioned_table.commit,
            batch_log.commit,
            keyed_table.upsert,
        ):
            write_batch(spark.range(i, i + 1, numPartitions=1))
    superseded = list_superseded_folders(spark, str(tmp_path / "whole"))
    assert [path.partition("/job/")[2] for path in superseded] == [
        "keyed/changes/0000000000",
        "versions/0000000000",
    ]

    def ignore_superseded(folder, names):
        return [name for name in names if f"{folder}/{name}" in superseded]

    shutil.copytree(tmp_path / "whole", tmp_path / "pruned", ignore=ignore_superseded)
    for original, pruned in zip(
        open_tables(tmp_path / "whole"), open_tables(tmp_path / "pruned")
    ):
        assert collect_sorted_tuples(pruned.read()) == collect_sorted_tuples(
            original.read()
        )
