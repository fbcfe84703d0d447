"""Tests for published and keyed tables and the batch jobs that write them."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    raise_error,
    reverse,
    sha2,
    timestamp_seconds,
    when,
)

from feedloom import SALES, SOCIAL
from feedloom.batch import upkeep
from feedloom.batch.backfill import backfill, top_up
from feedloom.batch.merge import merge_records
from feedloom.batch.quarantine import quarantine_incomplete, replay_dead_letters
from feedloom.operators.parsing import dead_letters
from feedloom.storage.journal import Journal
from feedloom.storage.keyed import KeyedTable
from feedloom.storage.parquet import append_new, publish, read_published
from feedloom.storage.workspace import new_temp_path, scratch_folder, shared_folder
from tests.support import (
    assert_same_rows,
    timestamp_at,
    landed,
    make_messages,
    physical_plan,
    make_post,
    recorded_writes,
    sale,
    values,
)


def greatest(rows):
    return rows.groupBy("id").agg(F.max("value").alias("value"))


def numbers(spark, start, end, value=0):
    return spark.range(start, end, numPartitions=1).withColumn("value", lit(value))


def make_large_events_df(spark):
    id_col = col("id")
    return spark.range(30_000).select(
        id_col.alias("event_id"),
        timestamp_seconds(id_col).alias("timestamp"),
        lit(timestamp_at()).alias("ingest_ts"),
        when(id_col % 100 == 0, "sales").otherwise("web").alias("source"),
        sha2(id_col.cast("string"), 256).alias("payload_json"),
    )


def test_journal_returns_latest_entry_and_rejects_overwrites(spark, tmp_path):
    journal = Journal(spark, str(tmp_path))
    assert journal.latest() == (0, {})
    for version in range(1, 20):
        journal.add(version, {"n": version})
        assert journal.latest() == (version, {"n": version})
    with pytest.raises(FileExistsError):
        journal.add(19, {})


def test_temp_paths_use_shared_dir_and_cleanup_removes_only_scratch_dir(spark):
    shared_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    assert shared_dir in Path(new_temp_path(spark, "job")).parents
    with scratch_folder(spark) as scratch_dir:
        (Path(scratch_dir) / "file").touch()
    assert not Path(scratch_dir).exists()
    assert Path(scratch_dir).parent.exists()


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host.example:7077", "local-cluster[2,1,512]"]
)
def test_cluster_requires_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_version_is_not_published_when_validation_fails(spark, tmp_path):
    def fail_validation(df):
        raise ValueError(f"{df.count()} rows are too few")

    publish(spark.range(5), str(tmp_path))
    with pytest.raises(ValueError, match="2 rows"):
        publish(spark.range(2), str(tmp_path), check=fail_validation)
    assert read_published(spark, str(tmp_path)).count() == 5


def test_append_inserts_only_new_keys_and_pushes_down_cluster_filters(spark, tmp_path):
    append_new(numbers(spark, 0, 2, value=1), str(tmp_path / "t"), ["id"], ["id"])
    with recorded_writes() as written_dfs:
        stored_df = append_new(
            numbers(spark, 1, 3, value=2), str(tmp_path / "t"), ["id"], ["id"]
        )
    assert values(stored_df, "id", "value") == [(0, 1), (1, 1), (2, 2)]
    plan = physical_plan(written_dfs[0])
    assert "PartitionFilters: [bucket" in plan
    assert "PushedFilters: [In(cluster" in plan


def test_upsert_does_not_read_or_rewrite_existing_files(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), numbers(spark, 0, 0).schema, greatest)
    table.upsert(numbers(spark, 0, 10))
    original_files = set(table.read().inputFiles())
    table.upsert(numbers(spark, 10, 20))
    with recorded_writes() as written_dfs:
        table.upsert(numbers(spark, 15, 25, value=1), notes={"step": 3})
    assert [df.inputFiles() for df in written_dfs] == [[]]
    assert original_files < set(table.read().inputFiles())
    assert values(table.read(), "id", "value") == [(n, int(n >= 15)) for n in range(25)]
    assert (table.version(), table.notes()) == (3, {"step": 3})


def test_minor_and_major_compaction_preserve_rows_and_metadata(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), numbers(spark, 0, 0).schema, greatest)
    table.upsert(numbers(spark, 0, 5000))
    for value in (1, 2, 3):
        table.upsert(numbers(spark, value, 5, value), notes={"step": value})
    base_layer = table.layers()[0]
    for is_major, expected_layers in ((False, 2), (True, 1)):
        table.compact(is_major)
        assert (len(table.layers()), base_layer in table.layers()) == (
            expected_layers,
            not is_major,
        )
        assert values(table.read(), "value") == [0] * 4996 + [1, 2, 3, 3]
        assert table.notes() == {"step": 3}


def test_failed_upsert_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), numbers(spark, 0, 0).schema, greatest)
    table.upsert(numbers(spark, 0, 3))
    error_expr = raise_error("disk full").cast("int")
    with pytest.raises(Exception, match="disk full"):
        table.upsert(numbers(spark, 0, 9).withColumn("value", error_expr))
    assert values(table.read(), "id") == [0, 1, 2]


def test_merge_keeps_latest_record_by_arrival_time_and_is_idempotent(spark, tmp_path):
    def make_sales(price, **arrivals):
        records = [
            sale(key, price=price, arrived_at=timestamp_at(n))
            for key, n in arrivals.items()
        ]
        return landed(spark, SALES, records)

    merge_records(
        make_sales(1.0, idle=5, older=5, tied=5, newer=5), SALES, str(tmp_path)
    )
    updates_df = make_sales(None, older=4, tied=5, newer=6, fresh=0)
    merged_df = merge_records(updates_df, SALES, str(tmp_path))
    assert values(merged_df, "transaction_id", "price", "action") == [
        ("fresh", 0.0, "inserted"),
        ("idle", 1.0, "unchanged"),
        ("newer", 0.0, "updated"),
        ("older", 1.0, "unchanged"),
        ("tied", 0.0, "updated"),
    ]
    rerun_df = merge_records(updates_df, SALES, str(tmp_path))
    assert_same_rows(
        rerun_df.drop("action").toArrow(), merged_df.drop("action").toArrow()
    )


@pytest.mark.parametrize("compact", [False, True])
def test_merge_rewrites_existing_files_only_when_compacting(spark, tmp_path, compact):
    def merge_sales(**arrival_days):
        records = [
            sale(key, arrived_at=timestamp_at(1440 * day))
            for key, day in arrival_days.items()
        ]
        table_path = str(tmp_path / "sales 50%")
        return merge_records(landed(spark, SALES, records), SALES, table_path, compact)

    original_files = set(merge_sales(old=0, recent=5, beside=5).inputFiles())
    merged_df = merge_sales(recent=6)
    assert original_files & set(merged_df.inputFiles()) == (
        set() if compact else original_files
    )
    assert values(merged_df, "transaction_id", "action") == [
        ("beside", "unchanged"),
        ("old", "unchanged"),
        ("recent", "updated"),
    ]


def test_backfill_is_idempotent(spark, tmp_path):
    for _ in range(2):
        backfill({SALES: landed(spark, SALES, [sale("a"), sale("b")])}, str(tmp_path))
    published_df = read_published(spark, str(tmp_path))
    assert values(published_df, "record_key") == ["a", "b"]
    assert all("/source=sales/" in path for path in published_df.inputFiles())


def test_incremental_backfill_adds_only_missing_records(spark, tmp_path):
    unified_df = backfill(
        {SALES: landed(spark, SALES, [sale("a")])}, str(tmp_path / "unified")
    )
    incoming_dfs = {
        SALES: landed(
            spark, SALES, [sale("a"), sale("b", 1), sale("b", 2), sale(user_id=None)]
        ),
        SOCIAL: landed(spark, SOCIAL, [make_post("a")]),
    }
    added_df = top_up(incoming_dfs, unified_df, str(tmp_path / "added"))
    assert added_df.columns == unified_df.columns
    assert values(added_df, "source", "record_key", "timestamp") == [
        ("sales", "b", timestamp_at(2)),
        ("social", "a", timestamp_at()),
    ]


def test_quarantine_stores_full_rejected_rows(spark, tmp_path):
    sales_df = landed(
        spark, SALES, [sale(), sale(user_id=None, product_id=None, price=2.0)]
    )
    quarantine_incomplete({SALES: sales_df}, str(tmp_path))
    quarantined_df = read_published(spark, str(tmp_path))
    assert values(quarantined_df, "price", "missing_fields", "has_complete_copy") == [
        (2.0, "user_id,product_id", True)
    ]


def test_dead_letter_replay_partitions_output_by_route(spark, tmp_path):
    dead_letters_df = dead_letters(
        make_messages(spark, ["oops", sale(quantity="2")]), SALES
    )
    replay_dead_letters(dead_letters_df, SALES, str(tmp_path))
    assert values(spark.read.parquet(f"{tmp_path}/v*/route=recovered"), "quantity") == [
        2
    ]
    assert values(
        spark.read.parquet(f"{tmp_path}/v*/route=quarantined"), "raw_payload"
    ) == ["oops"]


def test_compaction_splits_large_partition_into_evenly_sized_files(spark, tmp_path):
    events_df = make_large_events_df(spark)
    upkeep.compact(
        events_df.repartition(50), str(tmp_path), stored_bytes=4000, file_bytes=1000
    )
    file_sizes = [
        file.stat().st_size for file in tmp_path.glob("v*/source=web/*/*.parquet")
    ]
    assert len(file_sizes) == 4
    assert max(file_sizes) < 1.1 * min(file_sizes)
    assert (
        len(list(tmp_path.glob("v*/source=sales/ingest_date=2025-03-10/*.parquet")))
        == 1
    )
    published_df = read_published(spark, str(tmp_path)).drop("ingest_date")
    assert_same_rows(published_df.toArrow(), events_df.toArrow())


def test_compaction_is_not_published_when_payload_is_corrupted(
    spark, tmp_path, monkeypatch
):
    def corrupt_payload(rows, *_):
        corrupted_payload = when(col("event_id") == 77, reverse("payload_json"))
        return rows.withColumn(
            "payload_json", coalesce(corrupted_payload, "payload_json")
        )

    monkeypatch.setattr(upkeep, "_one_task_per_file", corrupt_payload)
    with pytest.raises(upkeep.RewriteMismatchError, match="web"):
        upkeep.compact(make_large_events_df(spark), str(tmp_path), stored_bytes=1)
    with pytest.raises(FileNotFoundError):
        read_published(spark, str(tmp_path))
