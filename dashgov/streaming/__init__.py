"""Structured Streaming jobs: continuous bronze ingestion and state maintained from request streams.

Each job reads a landing folder as a file stream and keeps its progress in a
checkpoint folder, so a restarted query resumes exactly where it stopped.
Results are committed per micro-batch, either by the exactly-once file sink or
as changed rows under the batch id (a replayed batch is skipped).
"""
