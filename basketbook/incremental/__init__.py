"""Tables updated incrementally on each load, by both batch and streaming jobs."""
