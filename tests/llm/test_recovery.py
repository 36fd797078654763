import threading
from contextlib import contextmanager

import pytest

from tests.llm.corpora import listed
from tillhouse.llm import queries


@contextmanager
def losing_shuffles(spark):
    """Drop all shuffle output once per job to simulate replacing the only executor."""
    sc = spark.sparkContext
    stop_event = threading.Event()
    affected_job_ids = set()
    spark_env = sc._jsc.sc().env()

    def drop_shuffle_output():
        while not stop_event.wait(0.005):
            if (
                new_job_ids := set(sc.statusTracker().getActiveJobsIds())
                - affected_job_ids
            ):
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )
                affected_job_ids.update(new_job_ids)

    fault_injector = threading.Thread(target=drop_shuffle_output)
    fault_injector.start()
    try:
        yield affected_job_ids
    finally:
        stop_event.set()
        fault_injector.join()


@pytest.mark.parametrize(
    "query",
    [
        queries.exact_dedup,
        queries.simhash_near_dedup,
        queries.substring_dedup,
        queries.sequence_packing,
        queries.shard_assignment,
        queries.url_verdicts,
    ],
)
def test_results_are_unchanged_after_shuffle_output_loss(spark, sample_dir, query):
    expected = listed(query(spark, sample_dir))
    with losing_shuffles(spark) as affected_job_ids:
        assert listed(query(spark, sample_dir)) == expected
    assert affected_job_ids
