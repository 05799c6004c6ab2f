"""Reports that need both what the collectors saw and what the event logs recorded."""
