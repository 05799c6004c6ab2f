"""End-to-end batch jobs. Each overwrites its entire output, so a rerun also recovers from an interrupted run."""
