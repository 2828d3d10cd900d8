"""Scans and sinks: tables, landed listing responses, category pages, archives."""
