"""Structured Streaming jobs that update their output incrementally as input arrives.

Each job stores its checkpoints in its output folder, so a restart with the same folder resumes without losing
or duplicating rows. Late data is never dropped, so state never expires.
"""
