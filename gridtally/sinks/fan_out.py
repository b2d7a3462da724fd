"""Sending stored rows to several sinks at once."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame


def fan_out(stored: DataFrame, sinks: list[Callable[[DataFrame], None]]) -> None:
    """Run every sink over ``stored``, concurrently; the first failure is raised after all ended.

    Pass rows read back from a written table, so that no sink computes them
    again and a lost executor costs only a re-read.
    """
    if not sinks:
        return
    with ThreadPoolExecutor(max_workers=len(sinks)) as pool:
        running = [pool.submit(sink, stored) for sink in sinks]
    for sink in running:
        sink.result()
