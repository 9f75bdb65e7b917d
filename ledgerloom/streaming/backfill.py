"""Backfill a streaming job's tables and state from historical data."""

import logging
from functools import partial

from ledgerloom.session import run_concurrently
from ledgerloom.sources.archive import Archive
from ledgerloom.sources.deliveries import (
    DEFAULT_DELIVERIES,
    add_lines,
    split_deliveries,
    plan_deliveries,
)
from ledgerloom.streaming.job import StreamingJob

log = logging.getLogger(__name__)


def backfill(
    job: StreamingJob, archive: Archive, deliveries: int = DEFAULT_DELIVERIES
) -> None:
    """Replay an archive through a job's inbox in landing order.

    The job is started and stopped for each delivery, so more deliveries mean smaller batches.
    Afterwards it can continue with live files. To resume an interrupted backfill, rerun it with
    an unchanged archive and the same number of deliveries.
    """
    lines_by_path = {f"{job.inbox}/{name}": archive.lines(name) for name in job.inputs}
    plan = plan_deliveries(list(lines_by_path.values()), deliveries)
    for delivery in (
        plan if job.needs_landing_order else split_deliveries(plan, deliveries)
    ):
        log.info(
            "replaying the lines of %s to %s", delivery.first_day, delivery.last_day
        )
        write_tasks = (
            partial(add_lines, delivery.of(lines), path, delivery.name)
            for path, lines in lines_by_path.items()
        )
        run_concurrently(job.spark, write_tasks)
        job.catch_up()
