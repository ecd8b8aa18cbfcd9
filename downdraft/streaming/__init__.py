"""Structured Streaming jobs that update tables incrementally as bars and scores arrive.

No job uses a watermark, so late bars are processed correctly regardless of delay. Results do not depend on
batch boundaries, arrival order or restarts.
"""
