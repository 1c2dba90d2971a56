"""Structured Streaming jobs that keep staged tables and reports current.

Each job reads its raw extract as a file stream with a declared schema, keeps
progress and state in a checkpoint folder, and writes through ``foreachBatch``
into a table folder per micro-batch. A batch that is replayed after a failure
overwrites its own folder, so nothing is applied twice; a stop and restart
resumes from the checkpoint, so nothing is lost.
"""
