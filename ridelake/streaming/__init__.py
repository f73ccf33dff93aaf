"""Checkpointed streaming versions of the lake's jobs.

Every stream is a Structured Streaming query whose ``foreachBatch`` runs
the same code as the batch job.  No stream keeps operator state: each
micro-batch overwrites whole partitions, so replaying a batch after a
failure, or restarting from the checkpoint, leaves the same tables.
"""

from ridelake.streaming.streams import (
    start_answers_stream,
    start_curate_stream,
    start_fetch_stream,
    start_ingest_stream,
    start_landing_stream,
    start_log_follower,
    start_requests_ingest_stream,
    start_route_stream,
    start_writes_ingest_stream,
)

__all__ = [
    "start_answers_stream",
    "start_curate_stream",
    "start_fetch_stream",
    "start_ingest_stream",
    "start_landing_stream",
    "start_log_follower",
    "start_requests_ingest_stream",
    "start_route_stream",
    "start_writes_ingest_stream",
]
