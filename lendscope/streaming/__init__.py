"""Structured Streaming jobs: incremental ingest, status refresh, underwriting.

Every job keeps its progress in a checkpoint under the shared output root,
so a stop and restart resumes exactly: sinks are written per micro-batch to
a folder named by the batch id with replace semantics, which makes a replay
of the same batch after a failure overwrite, never duplicate, its output.
"""
