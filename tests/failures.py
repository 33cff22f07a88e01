"""Fault injection that simulates executor loss by repeatedly dropping shuffle output."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from threading import Event

from tests.checks import to_records


def assert_survives_lost_shuffles(spark, job, data_dir):
    """Assert that `job` returns the same rows when all shuffle output is lost once per Spark job."""
    context = spark.sparkContext._jsc.sc()
    finished = Event()
    scheduler = context.dagScheduler()
    map_output_tracker = context.env().mapOutputTracker()

    def drop_shuffle_outputs():
        n_failures, n_jobs = 0, scheduler.numTotalJobs()
        while not finished.wait(0.002):
            if scheduler.numTotalJobs() > n_jobs:
                map_output_tracker.removeOutputsOnExecutor(context.env().executorId())
                n_failures = n_failures + 1
                n_jobs = scheduler.numTotalJobs()
        return n_failures

    def run_job():
        return Counter(map(repr, to_records(job(spark, data_dir))))

    expected = run_job()
    with ThreadPoolExecutor(1) as pool:
        failures_future = pool.submit(drop_shuffle_outputs)
        try:
            actual = run_job()
        finally:
            finished.set()
    assert failures_future.result() > 0 and expected and actual == expected
