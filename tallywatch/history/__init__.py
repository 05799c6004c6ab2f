"""Spark event log analysis of completed work: jobs, stages, tasks, executors and their graphs."""
