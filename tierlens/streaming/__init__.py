"""Structured Streaming jobs.

Each job is a function that returns a configured `DataStreamWriter`, checkpointed under the job's
directory. Call `.start()` on it to run it continuously, or pass it to `runner.run_available_now`.

No job sets a watermark: matches can be uploaded months late, and late data must not be dropped.
"""
