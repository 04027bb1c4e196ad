"""Structured Streaming jobs: continuous ingest, running counts, windows and dedupe.

Every job checkpoints under the session's shared folder, so a stopped query resumes
where it stopped. Sinks are either Spark's exactly-once file sink or ``foreachBatch``
writers that replace the output of a batch id, so a replayed batch never doubles rows.
"""
