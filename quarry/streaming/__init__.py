"""Structured Streaming versions of the incremental jobs.

Every stream reads files as they land in a source folder, keeps its running state in
Spark's checkpointed state store, and publishes after each micro-batch. A restart from
the same checkpoint resumes after the last committed batch: no line is lost or counted
twice. Queries run with an ``availableNow`` trigger by default (process what has
arrived, then stop), which suits scheduled runs; pass another trigger to keep them up.
"""
