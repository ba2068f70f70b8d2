"""Structured Streaming jobs.

Each job reads a folder of Parquet files as a stream (new files are new
input), processes every micro-batch with ``foreachBatch``, and keeps its progress
in a checkpoint folder.  Whatever batch ``b`` writes is stored under its number and
follows from earlier batches alone, so a replayed batch writes the same again and a
restart resumes from the checkpoint without loss or double counting.  ``run_available`` processes everything present and stops, which
is how a scheduled run uses these jobs.
"""
