"""Spark session configuration, shared scratch storage and concurrent job execution."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from callsheet.errors import Refused

Item = TypeVar("Item")
Result = TypeVar("Result")

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default INT96, this type has column statistics, which enable data skipping on timestamps.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Jobs and micro-batches reuse more stages than fit in the default codegen cache of 100 entries.
    "spark.sql.codegen.cache.maxEntries": "5000",
    # Capturing a Python call site for every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
MAX_CONCURRENT_JOBS = 8

_folder_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Job results do not depend on these settings."""
    builder = SparkSession.builder.appName("callsheet").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def session_with(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Create a session with the configuration of ``spark`` plus overrides, without affecting jobs in ``spark``."""
    session = spark.newSession()
    inherited_settings = session.conf.getAll
    for name, value in {**spark.conf.getAll, **settings}.items():
        if inherited_settings.get(name) != value:
            session.conf.set(name, value)
    return session


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset. It then gets a temporary folder that lasts as long as the process.
    """
    if checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None):
        return checkpoint_dir
    sc = spark.sparkContext
    with _folder_lock:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(_create_local_temp_dir(sc.master))
        return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def _create_local_temp_dir(master: str) -> str:
    if not master.startswith("local"):
        raise Refused("set spark.checkpoint.dir to a folder that all executors share")
    temp_dir = tempfile.mkdtemp(prefix="callsheet-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark action per item concurrently, so one job's straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently and return their results in input order."""
    return map_concurrently(spark, lambda action: action(), actions)
