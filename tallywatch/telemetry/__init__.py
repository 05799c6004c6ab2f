"""Cluster telemetry derived from collector polls: snapshots, events, state and episodes.

A *poll* fetches five JSON payloads from one cluster: its pods, and the applications, jobs, stages and
executors reported by its Spark driver. Polls are ordered by ``poll_id`` and deduplicated on redelivery.
A failed fetch means the state is unknown, whereas an empty list means no entries remain.

Reports take the raw documents as ``docs``. All except ``poll_health``, which measures deliveries, also
accept the ingest job's ``decoded_polls`` table, in which case parsing is skipped.
"""
