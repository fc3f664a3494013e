"""Structured Streaming jobs that keep stored tables current and resume from their checkpoints.

Devices upload weeks late and no reading may be lost for that, so there are no watermarks.
"""
