"""Structured Streaming jobs that incrementally update stored tables.

The upstream service corrects readings days later, so no watermark is safe and a state store would grow
without bound. These jobs keep their state in partitioned tables instead: each micro-batch reads only the
partitions it affects, and applying it is idempotent.
"""
