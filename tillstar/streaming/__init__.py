"""Incrementally update the staging tables, star schema and marts as data arrives.

Each stream checkpoints under ``_streams`` in its target and writes idempotently, so replaying a batch
has no effect. Streams use no watermark because late-arriving sales must still be counted. By default,
a stream processes all available data and returns its table; on restart, it resumes from its checkpoint.
"""
