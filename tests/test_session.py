from threading import Barrier

import pytest

from lakeweir.session import run_concurrently
from lakeweir.storage import new_scratch_folder, scratch_scope
from tests.support import SimulatedCrash


def test_concurrent_jobs_inherit_scheduler_pool_and_scratch_scope(spark):
    sc = spark.sparkContext
    start_barrier = Barrier(2, timeout=30)

    def get_pool_and_scratch_dir() -> tuple:
        return (
            sc.getLocalProperty("spark.scheduler.pool"),
            new_scratch_folder(spark, "job").rpartition("/")[0],
        )

    def job() -> tuple:
        start_barrier.wait()
        return get_pool_and_scratch_dir()

    sc.setLocalProperty("spark.scheduler.pool", "nightly")
    try:
        with scratch_scope(spark):
            assert run_concurrently(spark, job, job) == [get_pool_and_scratch_dir()] * 2
    finally:
        sc.setLocalProperty("spark.scheduler.pool", None)


def test_job_error_is_raised_after_other_jobs_finish(spark):
    counts = []

    def failing_job() -> None:
        raise SimulatedCrash

    with pytest.raises(SimulatedCrash):
        run_concurrently(
            spark, failing_job, lambda: counts.append(spark.range(5).count())
        )
    assert counts == [5]
