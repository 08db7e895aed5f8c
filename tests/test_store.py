"""Tests for commits, upserts and partitioning in the Parquet store."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from closebell.errors import ConcurrentWriteError
from closebell.plans.upkeep import compact_tables, unused_folders
from closebell.sinks.store import Store
from closebell.sources.folder import read_table
from closebell.tables import COMPANY, PRICES
from tests.builders import (
    PAST_TIMESTAMP,
    NOW,
    company,
    day,
    create_df,
    stored_bar,
    values,
    write_tables,
)
from tests.shuffles import count_shuffled_rows


def upsert_bars(store, *bars):
    with store.changes() as changes:
        changes.upsert(
            PRICES,
            create_df(store.spark, PRICES, bars).drop("created_at", "ohlc_valid"),
        )


def test_upsert_updates_inserts_and_preserves_created_at(make_store):
    stored_bars = [
        stored_bar("A", 1),
        stored_bar("A", 2, ohlc_valid=False),
        stored_bar("A", 40),
    ]
    store = make_store(daily_stock_price=stored_bars)
    for _ in range(2):
        upsert_bars(store, stored_bar("A", 2, 20), stored_bar("A", 41, 30))
        assert values(
            store.read(PRICES), "trade_date", "close_price", "ohlc_valid", "created_at"
        ) == [
            (day(1), 10, True, PAST_TIMESTAMP),
            (day(2), 20, True, PAST_TIMESTAMP),
            (day(40), 10, True, PAST_TIMESTAMP),
            (day(41), 30, True, NOW),
        ]


def test_upsert_overwrites_existing_value_with_null(spark, make_store):
    store = make_store(
        company=[company("A", sector="Fuels"), company("B", sector="Media")]
    )
    with store.changes() as changes:
        changes.upsert(COMPANY, create_df(spark, COMPANY, [company("A")]))
    assert values(store.read(COMPANY), "ticker", "sector") == [
        ("A", None),
        ("B", "Media"),
    ]


def test_upsert_writes_only_new_and_changed_rows_and_keeps_existing_files(
    spark, make_store
):
    store = make_store()
    upsert_bars(
        store,
        stored_bar("A", 1),
        stored_bar("A", 40),
        stored_bar("A", 70),
        stored_bar("C", 70),
    )
    files_before = set(store.read(PRICES).inputFiles())
    upsert_bars(store, stored_bar("A", 1), stored_bar("B", 40), stored_bar("A", 70, 11))
    files_after = set(store.read(PRICES).inputFiles())
    assert files_after > files_before
    assert values(
        spark.read.parquet(*files_after - files_before), "ticker", "trade_date"
    ) == [("A", day(70)), ("B", day(40))]


@pytest.mark.parametrize("is_first_write", [False, True])
def test_bulk_inserts_are_written_without_shuffle(
    spark, make_store, monkeypatch, is_first_write
):
    original_write = DataFrameWriter.parquet
    shuffled_row_counts = []

    def spy_write(writer, path):
        shuffled_row_counts.append(count_shuffled_rows(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    store = (
        make_store()
        if is_first_write
        else make_store(daily_stock_price=[stored_bar("0", 1)])
    )
    bar_df = create_df(spark, PRICES, [stored_bar("0", 1, 20)]).drop(
        "ticker", "created_at"
    )
    batch_df = (
        spark.range(20_000)
        .selectExpr("string(id) AS ticker")
        .crossJoin(F.broadcast(bar_df))
    )
    with store.changes() as changes:
        changes.upsert(PRICES, batch_df, "ticker = '0' OR NULL")
    assert sum(shuffled_row_counts) < 10
    counts = values(
        store.read(PRICES, [201601]).groupBy("close_price", "created_at").count(), "*"
    )
    assert counts == (
        [(20, NOW, 20_000)]
        if is_first_write
        else [(20, PAST_TIMESTAMP, 1), (20, NOW, 19_999)]
    )
    assert (
        "_in_place"
        not in spark.read.parquet(
            *store.read(PRICES).inputFiles(), mergeSchema=True
        ).columns
    )


def test_latest_upsert_takes_precedence_in_source_and_cloned_store(
    spark, make_store, tmp_path
):
    source_store = make_store(
        daily_stock_price=[stored_bar("A", 1), stored_bar("A", 2), stored_bar("A", 40)]
    )
    for price in (13, 11, 12):
        upsert_bars(source_store, stored_bar("A", 1, price))
    assert values(source_store.read(PRICES, [201601]), "close_price") == [10, 12]
    assert values(source_store.read(PRICES, [201602]), "close_price") == [10]
    cloned_store = Store(spark, str(tmp_path), source_store.folder.root)
    upsert_bars(cloned_store, stored_bar("A", 1, 10))
    assert (
        values(cloned_store.read(PRICES), "close_price", "created_at")
        == [(10, PAST_TIMESTAMP)] * 3
    )


def test_failed_write_commits_no_tables(spark, make_store):
    store = make_store()
    upsert_bars(store, stored_bar("A", 1))
    with pytest.raises(PySparkException, match="disk full"), store.changes() as changes:
        changes.replace(COMPANY, create_df(spark, COMPANY, [company("A")]))
        changes.replace(
            PRICES, store.read(PRICES).withColumn("volume", F.raise_error("disk full"))
        )
    reopened_store = Store(spark, store.folder.root)
    assert reopened_store.read(COMPANY).isEmpty()
    assert values(reopened_store.read(PRICES), "volume") == [100]


def test_reads_are_snapshot_isolated(make_store):
    store = make_store()
    upsert_bars(store, stored_bar("A", 1, 10))
    snapshot_df = store.read(PRICES)
    upsert_bars(store, stored_bar("A", 1, 20))
    assert values(snapshot_df, "close_price") == [10]


def test_concurrent_write_to_same_table_is_rejected(spark, make_store):
    store = make_store()
    concurrent_store = Store(spark, store.folder.root)
    upsert_bars(store, stored_bar("A", 1))
    with pytest.raises(ConcurrentWriteError):
        upsert_bars(concurrent_store, stored_bar("B", 1))
    assert values(read_table(spark, store.folder.root, PRICES), "ticker") == ["A"]


def test_writing_table_twice_in_one_commit_raises(spark, make_store):
    changes = make_store().changes()
    changes.append(COMPANY, COMPANY.empty(spark))
    with pytest.raises(ValueError, match="already written"):
        changes.append(COMPANY, COMPANY.empty(spark))


def test_compaction_dereferences_seed_files_without_modifying_them(spark, tmp_path):
    seed_dir = write_tables(
        tmp_path / "seed {tables}",
        daily_stock_price=[stored_bar("A", 1), stored_bar("A", 40)],
    )
    original_bytes = Path(seed_dir, PRICES.file_name).read_bytes()
    store = Store(spark, str(tmp_path / "the store [1]"), seed_dir)
    upsert_bars(store, stored_bar("A", 1, 11), stored_bar("B", 40))
    rows_before = values(store.read(PRICES), "*")
    compact_tables(store)
    assert values(store.read(PRICES), "*") == rows_before
    assert ["the%20store" in name for name in store.read(PRICES).inputFiles()] == [
        True,
        True,
    ]
    assert Path(seed_dir, PRICES.file_name).read_bytes() == original_bytes


def test_writes_to_cloned_store_do_not_modify_source(spark, make_store, tmp_path):
    source_store = make_store(daily_stock_price=[stored_bar("A", 1)])
    upsert_bars(source_store, stored_bar("A", 40), stored_bar("A", 70))
    cloned_store = Store(spark, str(tmp_path), source_store.folder.root)
    upsert_bars(cloned_store, stored_bar("A", 40, 11))
    assert values(cloned_store.read(PRICES), "close_price") == [10, 10, 11]
    assert values(
        read_table(spark, source_store.folder.root, PRICES), "close_price"
    ) == [10, 10, 10]


def test_concurrent_writes_to_different_tables_do_not_conflict(spark, make_store):
    store = make_store()
    concurrent_store = Store(spark, store.folder.root)
    with concurrent_store.changes() as changes:
        changes.replace(COMPANY, create_df(spark, COMPANY, [company("A")]))
        upsert_bars(store, stored_bar("A", 1))
    store.refresh()
    assert store.read(COMPANY).count() == store.read(PRICES).count() == 1


def test_unused_folders_lists_exactly_the_replaced_folders(spark, make_store):
    store = make_store()
    upsert_bars(store, stored_bar("A", 1), stored_bar("A", 40))
    for price in (11, 12):
        upsert_bars(store, stored_bar("A", 40, price))
        with store.changes() as changes:
            changes.replace(COMPANY, create_df(spark, COMPANY, [company("A")]))
            changes.replace(PRICES, store.read(PRICES, [201602]), [201602])
    upsert_bars(store, stored_bar("A", 1, 11))
    unused_dirs = tuple(values(unused_folders(spark, store.folder.root), "path"))
    all_files = {
        f"file:{path}"
        for path in Path(store.folder.root.removeprefix("file:")).rglob("*.parquet")
    }
    active_files = {
        name.replace("///", "/")
        for table in (COMPANY, PRICES)
        for name in store.read(table).inputFiles()
    }
    assert len(unused_dirs) == 5
    assert {
        name for name in all_files if not name.startswith(unused_dirs)
    } == active_files
