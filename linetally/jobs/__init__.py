"""Batch jobs that load, validate, merge and export tables.

Each job writes its tables to subdirectories of ``output_dir`` and returns its result as read back from
them. Every job is safe to interrupt and rerun. If ``output_dir`` is omitted, a ``run_<name>`` function
uses a new subdirectory of the shared directory.
"""
