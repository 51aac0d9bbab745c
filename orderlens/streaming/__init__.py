"""Structured Streaming jobs over the order delivery feed.

The feed arrives as files in a landing folder; each job reads it with
``readStream``, processes micro-batches, saves its progress in a checkpoint
folder and writes idempotently, so a stop and restart resumes without
losing or duplicating a version.
"""
