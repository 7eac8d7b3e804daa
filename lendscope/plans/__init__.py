"""Runnable jobs: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a folder holding the input tables as ``<name>.parquet``.
Jobs that write tables or files put them under the shared output root (see
``lendscope.session``) and return what they wrote, read back.
"""
