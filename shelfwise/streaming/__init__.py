"""Structured Streaming jobs that keep the histories and tables current as data lands.

Every job reads a landing folder (or table file) with ``readStream``, runs
until the available input is processed (``availableNow``), and commits each
micro-batch exactly once: output tables are partitioned (by date, crawl or a
hash bucket of the key), a batch replaces only the partitions it touches and
builds on what the batches before it left, so one replayed after a failure ends
the same, and the stream's checkpoint resumes where it stopped.
"""
