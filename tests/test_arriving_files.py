"""Tests for limiting file listing overhead when streaming many small export files."""

from ledgerloom.session import LISTING_PARALLELISM_KEY, limit_listing_parallelism
from ledgerloom.sources.export_folder import read_export_stream


def test_micro_batch_does_not_launch_one_listing_task_per_file(
    spark, settings, tmp_path
):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for i in range(120):
        (landing_dir / f"{i}.csv").write_text("amount\n1\n")
    batch_counts = []
    tracker = spark.sparkContext.statusTracker()
    with settings({LISTING_PARALLELISM_KEY: "1"}):
        spark.conf.unset(LISTING_PARALLELISM_KEY)
        writer = read_export_stream(spark, str(landing_dir)).writeStream.trigger(
            availableNow=True
        )
        query = writer.foreachBatch(
            lambda batch_df, _: batch_counts.append(batch_df.count())
        ).start(checkpointLocation=str(tmp_path / "checkpoint"))
        query.awaitTermination()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(query.runId))
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    assert batch_counts == [240]
    assert max(stage.numTasks for stage in stages if stage) < 120


def test_explicit_listing_parallelism_is_not_overridden(spark, settings):
    with settings({LISTING_PARALLELISM_KEY: "500"}):
        limit_listing_parallelism(spark)
        assert spark.conf.get(LISTING_PARALLELISM_KEY) == "500"
