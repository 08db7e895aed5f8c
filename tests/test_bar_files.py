"""Tests for reading delivered CSV files. All files, including the malformed ones, are synthetic."""

import math
from datetime import date

import pytest

from closebell.errors import MissingColumn
from closebell.sources.bar_files import (
    DELIVERED_BARS,
    group_paths_by_header,
    read_bar_files,
)
from tests.builders import values

HEADER = "ingest_seq,ticker,Date,Open,High,Low,Close,Adj Close,Volume"


def write_bar_file(root, day: int, name: str, text: str) -> None:
    partition_dir = root / f"landing_day=2017-01-{day:02}"
    partition_dir.mkdir(parents=True, exist_ok=True)
    (partition_dir / f"{name}.csv").write_bytes(text.encode())


def test_columns_are_matched_by_name_in_every_file(spark, tmp_path):
    root = tmp_path / "inbox 100%"
    write_bar_file(
        root, 2, "plain [1]", f'{HEADER}\n1," é,""x""\n",2017-01-02,1,2,3,4,5,6\n'
    )
    reversed_header = ",".join(
        f'"{name}"' for name in ["Repaired?", *reversed(HEADER.split(","))]
    )
    write_bar_file(
        root,
        2,
        "backwards",
        f"﻿{reversed_header}\r\ntrue,6,5,4,3,Infinity,,,ingest_seq,2\r\n",
    )
    write_bar_file(root, 3, "header only", HEADER)
    assert values(read_bar_files(spark, str(root)), "*") == [
        (1, date(2017, 1, 2), ' é,"x"\n', "2017-01-02", 1, 2, 3, 4, 5, 6),
        (2, date(2017, 1, 2), "ingest_seq", None, None, math.inf, 3, 4, 5, 6),
    ]


@pytest.mark.parametrize("column", ["Adj Close", "ingest_seq"])
def test_missing_required_column_raises(spark, tmp_path, column):
    write_bar_file(tmp_path, 2, "good", HEADER)
    write_bar_file(tmp_path, 2, "short", HEADER.replace(f"{column},", ""))
    with pytest.raises(MissingColumn, match=f"{column}.*short.csv"):
        read_bar_files(spark, str(tmp_path))


def test_type_mismatch_raises(spark, tmp_path):
    write_bar_file(tmp_path, 2, "bars", f"{HEADER}\n1,A,2017-01-02,one,2,3,4,5,6\n")
    with pytest.raises(Exception, match="bars.csv"):
        read_bar_files(spark, str(tmp_path)).collect()


def test_empty_directory_returns_empty_df_with_expected_schema(spark, tmp_path):
    bars_df = read_bar_files(spark, str(tmp_path))
    assert bars_df.isEmpty() and bars_df.dtypes == DELIVERED_BARS.empty(spark).dtypes


def test_partitions_with_one_header_are_listed_as_directories(spark, tmp_path):
    extended_header = f"{HEADER},Note"
    for day, name, header in [
        (2, "a", HEADER),
        (2, "b", HEADER),
        (3, "a", HEADER),
        (3, "b", extended_header),
    ]:
        write_bar_file(tmp_path, day, name, header)
    prefix = f"file:{tmp_path}/landing_day=2017-01-0"
    assert group_paths_by_header(spark, str(tmp_path)) == {
        HEADER: [f"{prefix}2/", f"{prefix}3/a.csv"],
        extended_header: [f"{prefix}3/b.csv"],
    }


def test_reads_files_from_hadoop_filesystem(spark, tmp_path, session_settings):
    write_bar_file(tmp_path, 2, "bars", f"{HEADER}\n1,A,2017-01-02,1,2,3,4,5,6\n")
    session_settings({"fs.viewfs.mounttable.deliveries.link./inbox": tmp_path.as_uri()})
    assert values(
        read_bar_files(spark, "viewfs://deliveries/inbox"), "ticker", "volume"
    ) == [("A", 6)]
