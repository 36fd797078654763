"""Capture Spark task metrics for a block of code using a temporary event log."""

import json
import tempfile
from contextlib import contextmanager
from pathlib import Path
from typing import NamedTuple


class Task(NamedTuple):
    """Metrics for a finished task: shuffle write, output and peak memory bytes, and rows read."""

    stage: int
    shuffled: int
    written: int
    memory: int
    rows_read: int


@contextmanager
def logged_tasks(spark):
    """Yield a list that is populated on exit with metrics for the tasks run in the block."""
    scala_sc = spark._jsc.sc()
    jvm = spark._jvm
    tasks = []
    conf = scala_sc.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    with tempfile.TemporaryDirectory() as log_dir:
        log_uri = jvm.java.net.URI(Path(log_dir).as_uri())
        listener_class = getattr(jvm, "org.apache.spark.scheduler.EventLoggingListener")
        listener = listener_class("tasks", jvm.scala.Option.empty(), log_uri, conf)
        listener.start()
        scala_sc.listenerBus().waitUntilEmpty()
        scala_sc.addSparkListener(listener)
        try:
            yield tasks
        finally:
            scala_sc.listenerBus().waitUntilEmpty(120_000)
            scala_sc.removeSparkListener(listener)
            listener.stop()
        with open(f"{log_dir}/tasks", encoding="utf-8") as log_file:
            tasks += (
                _parse_task_event(event)
                for event in map(json.loads, log_file)
                if "Task Metrics" in event
            )


def _parse_task_event(event):
    metrics = event["Task Metrics"]
    return Task(
        event["Stage ID"],
        metrics["Shuffle Write Metrics"]["Shuffle Bytes Written"],
        metrics["Output Metrics"]["Bytes Written"],
        metrics["Peak Execution Memory"],
        metrics["Input Metrics"]["Records Read"],
    )
