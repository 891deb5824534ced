"""Helpers for collecting Spark stage and task metrics."""


def measure_shuffle_bytes(spark, action):
    """Run ``action`` and return the total shuffle bytes written by its stages."""
    status_store, stage_ids = _run_and_get_stages(spark, action)
    return sum(
        status_store.lastStageAttempt(stage_id).shuffleWriteBytes()
        for stage_id in stage_ids
    )


def measure_rows_read(spark, action):
    """Run ``action`` and return the number of rows its stages read from files."""
    status_store, stage_ids = _run_and_get_stages(spark, action)
    return sum(
        status_store.lastStageAttempt(stage_id).inputRecords() for stage_id in stage_ids
    )


def measure_peak_task_memory(spark, action):
    """Run ``action`` and return the highest peak execution memory (sorts, aggregations and joins) of any task."""
    status_store, stage_ids = _run_and_get_stages(spark, action)
    task_lists = [status_store.taskList(stage_id, 0, 10_000) for stage_id in stage_ids]
    task_metrics = [
        tasks.apply(index).taskMetrics()
        for tasks in task_lists
        for index in range(tasks.size())
    ]
    return max(
        metrics.get().peakExecutionMemory()
        for metrics in task_metrics
        if metrics.isDefined()
    )


def _run_and_get_stages(spark, action):
    context = spark.sparkContext._jsc.sc()
    first_stage_id = context.dagScheduler().nextStageId()
    action()
    context.listenerBus().waitUntilEmpty()
    stage_ids = range(first_stage_id, context.dagScheduler().nextStageId())
    tracker = spark.sparkContext.statusTracker()
    return context.statusStore(), [
        stage_id for stage_id in stage_ids if tracker.getStageInfo(stage_id)
    ]
