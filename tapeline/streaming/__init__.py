"""Incremental jobs on Structured Streaming.

Sources are folders where files land (feed lines, or accepted events); each
job keeps its progress in a checkpoint under the cluster's shared folder, so
a stopped job resumes where it left off without losing or repeating input.
Sinks are written per micro-batch with idempotent overwrites, so a replayed
batch after a failure rewrites the same output.
"""
