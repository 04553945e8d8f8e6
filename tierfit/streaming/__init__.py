"""Structured Streaming jobs.

Each job stores its checkpoint and tables in ``out_dir`` and processes the files added since that checkpoint,
at most ``files_per_batch`` per micro-batch. It returns once all available data is processed or, if ``poll_seconds``
is set, polls for new files until stopped. Results are independent of batch size, arrival order and restarts.
"""
