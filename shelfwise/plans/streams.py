"""Streaming jobs, runnable as (spark, data_dir): each processes what has landed and returns its table."""

from shelfwise.streaming.polls import stream_daily_history, stream_inventory_status, stream_snapshot_upsert

__all__ = ["stream_daily_history", "stream_inventory_status", "stream_snapshot_upsert",
           ]
