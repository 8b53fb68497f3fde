"""Sinks whose output stays consistent across reruns, crashes and replayed micro-batches."""
