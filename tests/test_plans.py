"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

from hitparade.operators import ranking
from hitparade.plans import charts, topic


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_window_chart_limits_before_the_shuffle(spark, small_dir):
    plan = plan_text(charts.archive_window_chart(spark, small_dir))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_scans_read_only_needed_columns(spark, small_dir):
    counts = charts.archive_window_counts(spark, small_dir)
    plan = plan_text(counts)
    assert "ReadSchema: struct<song_id:string,timestamp:bigint>" in plan


def test_no_python_on_the_hot_path(spark, small_dir):
    for df in (
        charts.archive_window_chart(spark, small_dir),
        charts.archive_peak_top_k(spark, small_dir),
        topic.topic_plays(spark, small_dir),
        topic.topic_window_counts(spark, small_dir),
    ):
        plan = plan_text(df)
        for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
            assert python_node not in plan


def test_aggregations_combine_before_shuffling(spark, small_dir):
    plan = plan_text(charts.archive_window_counts(spark, small_dir))
    # Counts are combined before the first shuffle, and no row per window is shuffled after it.
    above, below = plan.rsplit("Exchange", 1)
    assert "partial_count" in below and "partial_count" not in above
    assert "hashpartitioning(song_id" in above and "hashpartitioning(window_start" not in plan


def test_payloads_are_parsed_before_the_shuffle(spark, small_dir):
    for df in (topic.topic_event_times(spark, small_dir), topic.topic_window_counts(spark, small_dir)):
        above, below = plan_text(df).rsplit("Exchange", 1)
        assert "from_json" in below and "from_json" not in above


def test_ranks_leave_counts_where_they_are(spark):
    """Counts are not shuffled again to meet the shift of their task, whatever their size."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        counts = spark.range(100).selectExpr("id % 3 AS window_end", "string(id) AS song_id", "id % 7 AS play_count")
        plan = plan_text(ranking.all_positions(counts))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_global_top_k_is_bounded(spark, small_dir):
    plan = plan_text(charts.archive_peak_top_k(spark, small_dir))
    assert "TakeOrderedAndProject" in plan
