"""Run Spark jobs concurrently, since a single small job leaves most cores idle."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

MAX_CONCURRENT_JOBS = 4


@contextmanager
def results_ahead(
    request: pytest.FixtureRequest,
    spark: SparkSession,
    data_dir: str,
    options: dict | None = None,
) -> Iterator[dict[Callable, Future[pa.Table]]]:
    """Submit each ``job`` used by the requesting module's selected tests and yield futures by job."""
    cases = [item for item in request.session.items if item.module is request.module]
    jobs = [case.callspec.params["job"] for case in cases if "job" in case.fixturenames]

    def run_job(job: Callable) -> pa.Table:
        return job(spark, data_dir, **(options[job] if options else {})).toArrow()

    pool = ThreadPoolExecutor(MAX_CONCURRENT_JOBS)
    try:
        yield {job: pool.submit(run_job, job) for job in dict.fromkeys(jobs)}
    finally:
        pool.shutdown(cancel_futures=True)
