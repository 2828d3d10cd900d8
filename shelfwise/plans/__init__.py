"""Runnable jobs: each reads the tables it needs from a data folder and returns its result.

Every job takes ``(spark, data_dir)`` first; the keyword parameters carry the
filter choice, the report range and the clock, with the defaults the shop's
dashboard uses for spring 2025.
"""
