"""Trigger settings for streaming writers."""

from __future__ import annotations


def trigger_options(interval: str | None = None, available_now: bool = False) -> dict | None:
    """Keyword arguments for ``DataStreamWriter.trigger``.

    ``interval`` (e.g. ``"30 seconds"``) runs micro-batches on a processing-time
    schedule; ``available_now`` processes what is there in bounded batches and stops
    (backfills and tests); neither runs micro-batches back to back.
    """
    if available_now:
        return {"availableNow": True}
    if interval:
        return {"processingTime": interval}
    return None
