"""Structured Streaming jobs that update results incrementally as Parquet files land in a directory.

Each job processes new files in micro-batches, then stops and returns its result. When rerun, on a
schedule or after a crash, it resumes from the checkpoint in its output directory. No job uses a
watermark, because rows in these feeds must be processed however late they arrive.
"""
