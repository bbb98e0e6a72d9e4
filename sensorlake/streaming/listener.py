"""Progress reporting for streaming queries."""

from __future__ import annotations

import logging
import threading
from collections import Counter, defaultdict

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

LOG = logging.getLogger("sensorlake.streaming")
_ATTACHED: dict[str, ProgressListener] = {}  # by application


class ProgressListener(StreamingQueryListener):
    """Logs query start, every progress report (with observed counts) and termination.

    Counts observed in a query's micro-batches are added up as they arrive, so that memory
    does not grow with the length of a run.
    """

    def __init__(self, logger: logging.Logger | None = None):
        super().__init__()
        self.log = logger or LOG
        self.totals: dict[tuple[str, str], Counter] = defaultdict(Counter)  # by run and metric
        self.ended: dict[str, threading.Event] = defaultdict(threading.Event)  # by run

    def onQueryStarted(self, event):
        self.log.info("query started: id=%s run=%s name=%s", event.id, event.runId, event.name)

    def onQueryProgress(self, event):
        progress = event.progress
        self.log.info("query progress: %s", progress.json)
        for name, row in (progress.observedMetrics or {}).items():
            self.totals[str(progress.runId), name].update(
                {key: value or 0 for key, value in row.asDict().items()})

    def onQueryIdle(self, event):
        pass

    def onQueryTerminated(self, event):
        error = event.exception
        self.ended[str(event.runId)].set()
        if error:
            self.log.error("query terminated with error: id=%s %s", event.id, error)
        else:
            self.log.info("query terminated: id=%s", event.id)


def report_progress(spark: SparkSession) -> ProgressListener:
    """The session's progress listener, attached on first use."""
    application = spark.sparkContext.applicationId
    if application not in _ATTACHED:
        _ATTACHED[application] = ProgressListener()
        spark.streams.addListener(_ATTACHED[application])
    return _ATTACHED[application]


def observed_totals(spark: SparkSession, query: StreamingQuery, name: str, timeout: float = 30.0) -> dict:
    """Sum of the metrics observed under ``name`` over all micro-batches of a query's run.

    Reports arrive a little after their batches; for a query that has ended this waits, up
    to ``timeout`` seconds, for its last one.
    """
    listener, run = report_progress(spark), str(query.runId)
    if not query.isActive:
        listener.ended[run].wait(timeout)
    return dict(listener.totals[run, name])
