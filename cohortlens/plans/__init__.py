"""The weekly asthma indicator jobs."""
