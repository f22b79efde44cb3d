"""The incremental insight job and its variants.

The stored insight table (:mod:`orderflow.plans.insight_table`) is a Parquet folder that runs append to.  A run
works out the rows to add as one distributed plan over the feed and the
stored table, cuts that plan's lineage in the checkpoint folder (so the
append cannot re-evaluate the anti join against the table it is changing),
appends once and reports counts taken from the materialised rows.  No row is
collected to the driver.  One writer at a time per table is assumed.
"""

from __future__ import annotations

import datetime as dt
import logging
import threading
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.operators.insights import (
    MODEL_PROVIDER,
    Explainer,
    build_insights,
    newest,
    template_explainer,
    unexplained_anomalies,
    without_insight,
)
from orderflow.plans.insight_table import read_insights, write_insights
from orderflow.schema import FEED_FIELDS
from orderflow.storage import cut_lineage

log = logging.getLogger(__name__)


@dataclass
class RunReport:
    fetched: int
    written: int
    rows: DataFrame


def append_insights(rows: DataFrame, path: str) -> int:
    """Append already materialised insight rows; returns how many were written.

    ``rows`` must be a lineage-cut DataFrame, so counting it reads the
    checkpoint rather than re-running the plan against the changed table.
    """
    n = rows.count()
    if n:
        write_insights(rows, path)
    return n


def insert_new_insights(
    feed: DataFrame,
    table_path: str,
    generated_at: dt.datetime | str | None = None,
    explainer: Explainer = template_explainer,
    model_provider: str = MODEL_PROVIDER,
) -> DataFrame:
    """Append an insight for each feed row whose insight id is not stored yet, one per id; returns them.

    Among rows sharing an id the first in feed order wins.  Stored rows are
    never changed.  Rerunning with the same rows appends nothing.  Text is
    built only for the rows that get stored.
    """
    fresh = without_insight(feed, read_insights(feed.sparkSession, table_path, feed))
    staged = cut_lineage(build_insights(fresh, generated_at, explainer, model_provider))
    append_insights(staged, table_path)
    return staged


def run_insight_job(
    feed: DataFrame,
    table_path: str,
    limit: int | None = 100,
    generated_at: dt.datetime | str | None = None,
    explainer: Explainer = template_explainer,
    model_provider: str = MODEL_PROVIDER,
) -> RunReport:
    """One run: the newest ``limit`` unexplained feed rows become insights; new ids are stored.

    Rows are fetched before any id check, so rows whose id is already stored
    (a NULL order, for one) still use up the limit.  Among fetched rows that
    share an id the first in fetch order is stored.
    """
    stored = read_insights(feed.sparkSession, table_path, feed)
    fetched_rows = cut_lineage(newest(unexplained_anomalies(feed, stored), limit))
    fetched = fetched_rows.count()
    staged = insert_new_insights(fetched_rows, table_path, generated_at, explainer, model_provider)
    written = staged.count()
    log.info("insight run: fetched %d anomaly rows, stored %d new insights", fetched, written)
    return RunReport(fetched=fetched, written=written, rows=staged)


def batch_feed(batch: DataFrame) -> DataFrame:
    """The anomaly-feed rows of one fact or error micro-batch: anomalous valid rows and every invalid row."""
    return batch.filter(F.col("is_anomaly") | (F.col("quality_status") == "invalid")).select(*FEED_FIELDS)


def insight_refresher(
    table_path: str,
    limit: int | None = None,
    feed_of: Callable[[DataFrame], DataFrame] = batch_feed,
    on_run: Callable[[RunReport], None] | None = None,
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` follow-up that runs the insight job on each written micro-batch.

    The run sees only the batch's own feed rows (``feed_of``), so its cost
    follows the batch, not the size of the fact and error tables; orders
    already explained and ids already stored are skipped as in any run.  The
    fact and error sinks are separate queries finishing batches on their
    own threads; the lock keeps their runs one at a time, so the insight
    table has a single writer.
    """
    lock = threading.Lock()

    def refresh(batch: DataFrame, _batch_id: int) -> None:
        with lock:
            report = run_insight_job(feed_of(batch), table_path, limit)
        if on_run is not None:
            on_run(report)

    return refresh


__all__ = [
    "RunReport", "append_insights", "batch_feed", "insert_new_insights", "insight_refresher",
    "read_insights", "run_insight_job",
]
