"""Structured Streaming jobs that keep tables up to date.

Late-arriving rows are never dropped, and results are independent of arrival order and micro-batch boundaries.
"""
