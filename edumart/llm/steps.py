"""Checkpoint intermediate results and clean up their shuffle files eagerly.

A job that shuffles the corpus several times would otherwise keep all of its shuffle files on the executors'
disks until the next garbage collection. They are not needed once a checkpoint is written to shared storage.
"""

from collections.abc import Callable, Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame

from edumart.storage.scratch import Scratch

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class CheckpointManager(Scratch):
    """Manages the checkpoints of one job. As a context manager, it deletes them on exit."""

    def keep(self, df: DataFrame) -> DataFrame:
        conf = df.sparkSession.conf
        previous_value = conf.get(SHUFFLE_CLEANUP_CONF)
        conf.set(SHUFFLE_CLEANUP_CONF, "true")
        try:
            return super().keep(df)
        finally:
            conf.set(SHUFFLE_CLEANUP_CONF, previous_value)


def stored(df: DataFrame) -> DataFrame:
    """Checkpoint `df` and retain the files, for results that a returned DataFrame still depends on."""
    return CheckpointManager(df.sparkSession).keep(df)


def run_stages(
    df: DataFrame, stages: Sequence[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Run and checkpoint the stages in order, deleting each checkpoint once the next one is written."""
    with ExitStack() as previous_stack:
        for stage in stages[:-1]:
            with ExitStack() as current_stack:
                df = current_stack.enter_context(
                    CheckpointManager(df.sparkSession)
                ).keep(stage(df))
                previous_stack.close()
                previous_stack.push(current_stack.pop_all())
        return stored(stages[-1](df))
