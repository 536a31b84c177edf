"""Streaming jobs that consume the live feed.

Results must not depend on how late a row or its duplicate arrives, which rules out watermarks.
To avoid unbounded operator state, each job keeps its state in stored tables and reads only the
part that a micro-batch can affect. When restarted with the same ``output_dir``, a job resumes
where it stopped with exactly-once semantics.
"""
