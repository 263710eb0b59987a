"""Run end-to-end queries in a background process while the main process runs the other tests.

Most tests run small Spark jobs sequentially and monkeypatch the library. A separate process lets
the queries use the idle cores and isolates them from those patches.
"""

import multiprocessing
import queue
import traceback
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import SparkSession

from platterwatch.plans.catalog import get_all_queries


class QueryRun(NamedTuple):
    """A query to run. ``broadcasts=False`` simulates a fleet too large for broadcast joins."""

    name: str
    data_dir: str
    broadcasts: bool = True


def start_spark(shared_dir: str) -> SparkSession:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", False)
        .config("spark.ui.showConsoleProgress", False)
        .config("spark.driver.memory", "6g")
        .config("spark.sql.shuffle.partitions", "8")
        # This zone has a large UTC offset and a DST transition within the scoring range.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .config("spark.checkpoint.dir", shared_dir)
        .config("spark.sql.warehouse.dir", f"{shared_dir}/warehouse")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("FATAL")
    return session


def _execute_runs(
    runs: Sequence[QueryRun], shared_dir: str, outcomes: multiprocessing.Queue
) -> None:
    spark = start_spark(shared_dir)
    sessions = {True: spark, False: spark.newSession()}
    sessions[False].conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    def execute_run(run: QueryRun) -> None:
        try:
            outcome = get_all_queries()[run.name](
                sessions[run.broadcasts], run.data_dir
            ).toArrow()
        except Exception:
            outcome = RuntimeError(traceback.format_exc())
        outcomes.put((run, outcome))

    with spark, ThreadPoolExecutor(5) as pool:
        pool.map(execute_run, runs)


class BackgroundQueryRunner:
    """Immediately submits the query runs, in order, to a background process."""

    def __init__(self, runs: Sequence[QueryRun], shared_dir: str):
        context = multiprocessing.get_context("spawn")
        self._outcomes = context.Queue()
        self._finished = {}
        self._process = context.Process(
            target=_execute_runs, args=(runs, shared_dir, self._outcomes)
        )
        if runs:
            self._process.start()

    def result(self, run: QueryRun) -> pa.Table:
        while run not in self._finished:
            try:
                self._finished.update([self._outcomes.get(timeout=5)])
            except queue.Empty:
                assert (
                    self._process.is_alive()
                ), "the process that runs the queries has ended"
        if isinstance(outcome := self._finished[run], Exception):
            raise outcome
        return outcome

    def close(self) -> None:
        if self._process.is_alive():
            self._process.terminate()
