"""Structured Streaming jobs over arriving receipt lines and receipts.

Every job writes through Spark's file sink, which commits each micro-batch
exactly once through its metadata log, and keeps its progress in a
checkpoint folder: a stopped job restarts where it left off without losing
or repeating rows.  Paths must be on storage every executor can reach.
"""
