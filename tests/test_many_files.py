"""Tests that listing and reading many small delivery files takes only a few Spark tasks."""

from ordermill.settings import private_session
from ordermill.sources.deliveries import scan_folder, watch_folder
from tests.support import to_csv_text, make_order, stage_figures, write_text

FILES_PER_CORE = 40


def write_inbox_files(spark, inbox):
    num_files = FILES_PER_CORE * spark.sparkContext.defaultParallelism
    for i in range(num_files):
        write_text(inbox / f"{i}.csv", to_csv_text([make_order(str(i))]))
    return num_files


def test_micro_batch_listing_does_not_launch_one_task_per_file(spark, tmp_path):
    num_files = write_inbox_files(spark, tmp_path / "inbox")
    batch_counts = []
    query = (
        watch_folder(spark, str(tmp_path / "inbox"))
        .writeStream.option("checkpointLocation", str(tmp_path / "checkpoint"))
        .trigger(availableNow=True)
        .foreachBatch(lambda batch_df, _: batch_counts.append(batch_df.count()))
        .start()
    )
    query.awaitTermination()
    sc = spark.sparkContext
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(str(query.runId)))
    stages = filter(
        None,
        (tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds),
    )
    assert batch_counts == [2 * num_files]
    assert max(stage.numTasks for stage in stages) <= sc.defaultParallelism


def test_scan_folder_packs_small_files_into_few_tasks(spark, tmp_path):
    num_files = write_inbox_files(spark, tmp_path)
    with stage_figures(spark, "inputRecords", "numTasks") as get_stage_metrics:
        deliveries = scan_folder(spark, str(tmp_path))
        task_counts = [
            num_tasks
            for num_lines, num_tasks in get_stage_metrics()
            if num_lines == 2 * num_files
        ]
    assert task_counts and max(task_counts) <= spark.sparkContext.defaultParallelism
    assert deliveries.files.count() == num_files


def test_private_session_inherits_checkpoint_dir_from_builder(spark, tmp_path):
    parent_session = spark.newSession()
    parent_session._jsparkSession.sessionState().conf().setConfString(
        "spark.checkpoint.dir", str(tmp_path)
    )
    child_session = private_session(
        parent_session, {"spark.sql.files.minPartitionNum": "3"}
    )
    assert child_session.conf.get("spark.checkpoint.dir") == str(tmp_path)
    assert child_session.conf.get("spark.sql.files.minPartitionNum") == "3"
    assert parent_session.conf.get("spark.sql.files.minPartitionNum", None) is None
