"""Structured Streaming jobs over the odds log: validated ingest with
re-delivery removal, current quotes, hourly counts, late-arrival routing and
running match activity.  Every job keeps its state in a checkpoint folder
and writes idempotently, so a stopped stream restarts where it left off."""
