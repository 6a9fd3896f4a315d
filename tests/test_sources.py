"""Test readers and writers. All malformed lines and corrupt files are synthetic."""

import datetime as dt
import math
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError

from isohyet.schema import OBSERVATION_SCHEMA, STATION_LAYOUT
from isohyet.sources import daily
from isohyet.sources.archive_folder import archive_sizes
from isohyet.sources.csv_files import read_csv, write_csv
from isohyet.sources.fixed_width import parse_fixed_width
from tests.builders import (
    make_df,
    make_observation,
    make_observations_df,
    collect_sorted_rows,
    format_station_line,
    write_lines,
)
from tests.comparison import assert_same_rows
from tests.tiny_archive import write_tiny_archive


def parse_lines(spark, *lines):
    parsed_df = daily.parse_observations(make_df(spark, zip(lines), "line string"))
    return [tuple(row) for row in parsed_df.collect()]


def test_yearly_files_are_read_with_observation_schema(spark, tiny):
    year_df = daily.read_daily_year(spark, tiny.daily_folder, 2001)
    assert year_df.schema == OBSERVATION_SCHEMA
    assert collect_sorted_rows(year_df.filter("element = 'PRCP'")) == [
        ("UST00000004", dt.date(2001, 1, 5), "PRCP", 0.0, "T", None, "S", "2400"),
        ("UST00000004", dt.date(2001, 1, 6), "PRCP", None, None, None, "S", None),
    ]
    assert tiny.daily().count() == 13


def test_year_range_prunes_files(spark, tmp_path):
    folder = f"{write_tiny_archive(tmp_path)}/daily"
    Path(folder, "2002.csv.gz").write_bytes(b"not gzip at all")
    assert daily.read_daily_years(spark, folder, 1990, 2001).count() == 13
    scopes = {"first": (2000, 2000), "both": (2000, 2001), "absent": (2003, 2009)}
    counts_df = daily.count_by_scope(spark, folder, scopes)
    assert collect_sorted_rows(counts_df) == [("absent", 0), ("both", 13), ("first", 8)]


def test_reads_year_from_folder_of_part_files(spark, tmp_path):
    write_lines(tmp_path / "2010.csv.gz" / "part-0.gz", ["a"])
    write_lines(tmp_path / "2010.csv.gz" / "part-1.gz", ["b"])
    write_lines(tmp_path / "2011.csv", ["c"])
    write_lines(tmp_path / "readme.txt", ["d"])
    lines_df = daily.read_daily_lines(spark, str(tmp_path))
    assert collect_sorted_rows(lines_df) == [
        (None, "d"),
        (2010, "a"),
        (2010, "b"),
        (2011, "c"),
    ]


def test_reads_all_non_hidden_files_regardless_of_name(spark, tmp_path):
    folder = tmp_path / "a folder"
    file_names = [
        "2015.csv.gz",
        "2016.csv.bz2",
        "2017-late.csv.gz",
        "re+sent [2017] 5%.txt",
        "undated",
    ]
    for name in [*file_names, "_hidden=1", ".hidden"]:
        write_lines(folder / name, ["A,20170105,PRCP,1", " ", "A,20160105,PRCP,x", "B"])
    assert daily.read_daily(spark, str(folder)).count() == 15
    expected_summary = (3, 2, 1, dt.date(2016, 1, 5), dt.date(2017, 1, 5))
    assert collect_sorted_rows(daily.summarize_files(spark, str(folder))) == [
        (n, *expected_summary) for n in file_names
    ]
    with pytest.raises(ValueError, match="undated"):
        daily.read_daily_years(spark, str(folder), 2016, 2017)
    (folder / "undated").rename(folder / "1999")
    assert daily.read_daily_years(spark, str(folder), 2016, 2017).count() == 9


def test_unreadable_file_raises_even_with_ignore_corrupt_files(
    spark, settings, tmp_path
):
    (tmp_path / "2002.csv.gz").write_bytes(b"not gzip at all")
    with settings({"spark.sql.files.ignoreCorruptFiles": True}):
        with pytest.raises(Py4JJavaError, match="2002.csv.gz"):
            daily.summarize_files(spark, str(tmp_path)).collect()
    (tmp_path / "2003.zip").write_bytes(b"PK")
    with pytest.raises(ValueError, match="2003.zip"):
        daily.read_daily(spark, str(tmp_path))


def test_lines_are_filtered_before_parsing_and_shuffling(spark, tmp_path, capsys):
    lines = [
        "NZ1,20170105,TMAX,1",
        "NZ1,20170105,TMAXI,2",
        "NZ1,,PRCP,3,TMAX",
        "US1,,TMAX,4",
    ]
    write_lines(tmp_path / "2017.csv.gz", lines)
    filtered_df = daily.read_daily(
        spark, str(tmp_path), True, country="NZ", elements=["TMAX"]
    )
    filtered_df.explain()
    plan = capsys.readouterr().out
    scan_subplan = plan[max(plan.index("Generate"), plan.index("Exchange")) :]
    assert "StartsWith(value" in scan_subplan and "Contains(value" in scan_subplan
    assert collect_sorted_rows(filtered_df, "value") == [(1.0,)]


def test_spread_option_parses_large_gzip_file_in_parallel(spark, tmp_path):
    write_lines(
        tmp_path / "2017.csv.gz", (f"A,20170105,PRCP,{n}" for n in range(100_000))
    )
    single_partition_df = daily.read_daily(spark, str(tmp_path))
    repartitioned_df = daily.read_daily(spark, str(tmp_path), spread=True)
    assert_same_rows(repartitioned_df, single_partition_df)
    assert (
        single_partition_df.selectExpr("spark_partition_id()").distinct().count() == 1
    )
    assert repartitioned_df.selectExpr("spark_partition_id()").distinct().count() > 4


def test_missing_archive_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        daily.read_daily(spark, str(tmp_path / "absent"))


def test_value_parsing_accepts_only_plain_decimals(spark):
    cases = {" +1. ": 1.0, "-.5": -0.5, "007": 7.0}
    cases |= dict.fromkeys(
        ["1e3", "NaN", "12d", ".", "1.2.3", "- 1", "\t1", "1 ", "٧", ""]
    )
    assert [
        row[3] for row in parse_lines(spark, *(f"A,,,{text}" for text in cases))
    ] == [*cases.values()]


def test_date_parsing_accepts_only_valid_yyyymmdd(spark):
    cases = {"20000229": dt.date(2000, 2, 29), "00010101": dt.date(1, 1, 1)}
    cases |= dict.fromkeys(["19000229", "00000101", "20171301"])
    cases |= dict.fromkeys(["2017-01-05", "2017015", "201701051"])
    assert [row[1] for row in parse_lines(spark, *(f"A,{text}" for text in cases))] == [
        *cases.values()
    ]


def test_lines_split_at_every_comma_without_trimming(spark):
    assert parse_lines(spark, "", "  ", ' a,,"b,1,c",,, 0700,surplus,more', "\t") == [
        (" a", None, '"b', 1.0, 'c"', None, None, " 0700"),
        ("\t", *[None] * 7),
    ]


def test_fixed_width_files(tiny):
    stations = collect_sorted_rows(tiny.stations())
    assert stations[1] == (
        "NZT00000002",
        -41.0,
        179.5,
        3.0,
        None,
        "BRAVO HILL",
        None,
        None,
        None,
    )
    assert stations[3][3:] == (810.0, "TX", "CHARLIE, NORTH", "GSN", "HCN", "70004")
    assert collect_sorted_rows(tiny.inventory())[-1] == (
        "UST00000004",
        35.25,
        -100.75,
        "AWND",
        1980,
        1985,
    )
    assert collect_sorted_rows(tiny.countries())[0] == (
        "AQ",
        "Atoll One [United States]",
    )
    assert collect_sorted_rows(tiny.states()) == [("TX", "TEXAS"), ("WY", "WYOMING")]


def field_values(field):
    if field.kind == "decimal":
        return st.none() | st.integers(-9999, 9999).map(lambda tenths: tenths / 10)
    alphabet = st.characters(exclude_categories=["Cs"], exclude_characters="\r\n")
    return st.text(alphabet, max_size=field.length).map(
        lambda text: text.strip(" ") or None
    )


@hypothesis_settings(max_examples=10, deadline=None, derandomize=True)
@given(st.lists(st.tuples(*map(field_values, STATION_LAYOUT)), min_size=1, max_size=20))
def test_fixed_width_station_lines_round_trip(spark, stations):
    lines_df = make_df(
        spark, [(format_station_line(*station),) for station in stations], "line string"
    )
    assert [
        tuple(row) for row in parse_fixed_width(lines_df, STATION_LAYOUT).collect()
    ] == stations


@pytest.mark.parametrize("header", [False, True])
def test_csv_round_trip_preserves_values(spark, tmp_path, header):
    observations_df = make_observations_df(
        spark,
        [
            (" A ", dt.date(1, 1, 1), 'say "so", \\', 1e-7, "\t", "", "null", "0700"),
            ("#B", dt.date(9999, 12, 31), "é", math.inf, None, None, None, None),
            (None,) * 8,
        ],
    )
    write_csv(observations_df, str(tmp_path / "out"), header=header)
    assert_same_rows(
        read_csv(spark, str(tmp_path / "out"), observations_df.schema, header),
        observations_df,
    )


def test_csv_overwrite_requires_explicit_mode_and_keeps_backup(spark, tmp_path):
    path = str(tmp_path / "out")
    old_df, new_df = (
        make_observations_df(
            spark, [make_observation(station_id, "2017-01-05", "TMAX", 1)]
        )
        for station_id in "AB"
    )
    write_csv(old_df, path)
    assert [p.read_text() for p in Path(path).glob("part-*")] == [
        "A,20170105,TMAX,1.0,,,S,\n"
    ]
    with pytest.raises(FileExistsError):
        write_csv(new_df, path)
    write_csv(new_df, path, "ignore")
    write_csv(new_df, path, "overwrite")
    write_csv(new_df, path, "append")
    assert collect_sorted_rows(read_csv(spark, path, new_df.schema), "station_id") == [
        ("B",),
        ("B",),
    ]
    assert [p.read_text()[0] for p in tmp_path.glob("_out.replaced-*/part-*")] == ["A"]


def test_archive_sizes_use_file_metadata(spark, tmp_path):
    root = tmp_path / "an archive"
    write_lines(root / "stations", ["é"])
    write_lines(root / "daily" / "2010.csv" / "part-0", ["abc"])
    write_lines(root / "daily" / "2010.csv" / "part-1", [""])
    write_lines(root / "daily" / "2010.csv" / "_SUCCESS", ["marker"])
    (root / "daily" / "2011.csv.gz").write_bytes(b"not gzip")
    assert archive_sizes(spark, str(root)).count() == 4
    assert collect_sorted_rows(archive_sizes(spark, f"{root}/", "dataset")) == [
        ("daily", 13),
        ("stations", 3),
    ]
    assert collect_sorted_rows(archive_sizes(spark, str(root), "scope")) == [
        ("daily", "2010", 5),
        ("daily", "2011", 8),
        ("daily", "total", 13),
        ("stations", "total", 3),
    ]
