"""Check the number of scans, parsing steps and shuffles in the jobs' physical plans."""

import pytest

from feedloom import WEB
from feedloom.plans.catalog import PLANS
from feedloom.sources.tables import Tables
from feedloom.streaming.resume import filter_unread_messages
from tests.support import make_df, physical_plan, recorded_writes, values


def get_physical_plan(spark, data_dir, plan_name):
    result_df = PLANS[plan_name](spark, data_dir)
    result_df.collect()
    return physical_plan(result_df)


def test_parses_each_message_once_without_shuffle(spark, odd_dir):
    plan = get_physical_plan(spark, odd_dir, "web_topic_parse")
    assert plan.count("from_json") == 1
    assert "Exchange" not in plan
    assert "msg_key" not in plan


def test_cleaning_pushes_down_filters_and_partially_aggregates_before_single_shuffle(
    spark, odd_dir
):
    _, shuffle, pre_shuffle_plan = get_physical_plan(
        spark, odd_dir, "sales_clean"
    ).partition("Exchange")
    assert shuffle
    assert "Exchange" not in pre_shuffle_plan
    assert "partial_max" in pre_shuffle_plan
    assert (
        "PushedFilters: [IsNotNull(timestamp), IsNotNull(transaction_id)"
        in pre_shuffle_plan
    )


@pytest.mark.parametrize(
    ("name", "tables"),
    [
        ("feed_field_profile", 3),
        ("hot_message_keys", 3),
        ("shared_watermark_timeline", 3),
        ("query_restart_report", 1),
    ],
)
def test_report_scans_each_table_once(spark, odd_dir, name, tables):
    assert get_physical_plan(spark, odd_dir, name).count("FileScan") == tables


def test_repeat_delay_sweep_joins_materialized_data_instead_of_source_tables(
    spark, odd_dir
):
    input_files = PLANS["repeat_delay_sweep"](spark, odd_dir).inputFiles()
    assert input_files
    assert not any(odd_dir in path for path in input_files)


def test_stall_report_scans_polls_once(spark, odd_dir):
    with recorded_writes() as written_dfs:
        report_df = PLANS["stalled_query_report"](spark, odd_dir)
    (scan_df,) = (
        df for df in (*written_dfs, report_df) if odd_dir in "".join(df.inputFiles())
    )
    assert physical_plan(scan_df).count("FileScan") == 1


def test_resumed_consumer_pushes_down_offset_filters(spark, odd_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    offset_row = {"source": "web", "partition_id": 1, "next_offset": 2**30}
    offsets_df = make_df(
        session, [offset_row], "source string, partition_id bigint, next_offset bigint"
    )
    unread_df = filter_unread_messages(
        {WEB: Tables(session, odd_dir).topic(WEB)}, offsets_df
    )
    assert f"GreaterThanOrEqual(msg_offset,{2**30})" in physical_plan(unread_df)
    assert values(unread_df.select("partition_id").distinct(), "partition_id") == [0, 2]


def test_model_scoring_runs_in_jvm_and_tokenizes_each_payload_once(spark, odd_dir):
    with recorded_writes() as written_dfs:
        PLANS["model_score_batch"](spark, odd_dir)
    plan = physical_plan(written_dfs[-1])
    assert not any(
        operator in plan for operator in ("Python", "Join", "Exchange", "from_json")
    )
    assert plan.count("split(") == 1


def test_model_comparison_tokenizes_once_without_shuffling_payloads(spark, odd_dir):
    plan = get_physical_plan(spark, odd_dir, "prediction_daily_monitor")
    assert plan.count("split(") == 1
    assert "BroadcastHashJoin" in plan
    assert "Python" not in plan
    assert "payload_json" not in plan.rpartition("Exchange hashpartitioning")[0]
