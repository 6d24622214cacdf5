"""Structured Streaming jobs: incremental ingest, first-seen products, late files, error alerts.

Every job runs with ``trigger(availableNow=True)``: it processes what has
landed since the last run and stops, keeping its progress in a checkpoint
location so a stopped or repeated run neither loses nor repeats input.
"""
