"""Running monthly counts: counting is spread over tasks, whatever the size of the result."""

from roadstar.streaming import monthly


def test_counts_are_made_by_many_tasks_and_written_as_one_file(spark, scratch_dir):
    records = [(f"2023-0{1 + i % 3}-05", str(i % 20)) for i in range(60)]
    spark.createDataFrame(records, "data_acidente string, num_acidente string").coalesce(1).write.parquet(f"{scratch_dir}/in")
    stream = spark.readStream.schema("data_acidente string, num_acidente string").parquet(f"{scratch_dir}/in")
    stages = []

    def tasks_of(group):
        tracker = spark.sparkContext.statusTracker()
        for job in tracker.getJobIdsForGroup(group):
            stages.extend(tracker.getStageInfo(s).numTasks for s in tracker.getJobInfo(job).stageIds if tracker.getStageInfo(s))

    for query in monthly.start_monthly(stream, f"{scratch_dir}/out", f"{scratch_dir}/checkpoint"):
        query.awaitTermination()
        tasks_of(str(query.runId))
    # The session's number of shuffle partitions: for both counts, and for telling ids apart. The one file is read by one task.
    assert stages.count(8) == 3
    assert len(spark.read.parquet(f"{scratch_dir}/out/records").inputFiles()) == 1
    assert sorted((str(r["month"]), r["records"], r["accidents"]) for r in monthly.monthly_counts(spark, f"{scratch_dir}/out").collect()) == [
        ("2023-01-01", 20, 20), ("2023-02-01", 20, 20), ("2023-03-01", 20, 20)]
