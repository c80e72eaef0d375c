"""Structured Streaming jobs that update stored tables incrementally.

Each job takes a streaming DataFrame and an output warehouse, and returns a stream writer on which
the caller sets the trigger. There are no watermarks, so late data is never dropped, and results
match the batch job regardless of batch boundaries or arrival order. Checkpoints are stored in the
warehouse alongside the tables, and jobs resume from them without losing or duplicating rows.
"""
