"""Fault injection: crashes between a job's table commits, and executor loss mid-iteration."""

from collections.abc import Callable

from ledgerloom.storage.files import move

CRASH_MESSAGE = "made-up crash"

# Maps each folder with crash injection enabled to the tables that have already triggered a crash.
_crashed_tables_by_folder: dict[str, set[str]] = {}


def move_and_maybe_crash(spark, source: str, target: str) -> None:
    """Perform the rename that commits a table version, then crash once per targeted table."""
    move(spark, source, target)
    table_path = target.rpartition("/")[0]
    for folder, crashed_tables in list(_crashed_tables_by_folder.items()):
        if table_path.startswith(folder) and table_path not in crashed_tables:
            crashed_tables.add(table_path)
            raise RuntimeError(CRASH_MESSAGE)


def run_with_injected_crashes(action: Callable[[], None], folder: str) -> int:
    """Run and retry ``action``, crashing after the first commit to each table under ``folder``.

    Return the number of crashes. Requires the ``crash_prone`` fixture.
    """
    _crashed_tables_by_folder[folder] = set()
    while True:
        try:
            action()
            return len(_crashed_tables_by_folder.pop(folder))
        except Exception as error:
            if CRASH_MESSAGE not in str(error):
                raise


def simulate_executor_loss(spark) -> None:
    """Drop all shuffle output and cached blocks from a local session's only executor."""
    jsc = spark.sparkContext._jsc
    spark_env = jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(jsc.getPersistentRDDs()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)
