"""Structured Streaming jobs over the feed of new, corrected and withdrawn readings.

Messages may be duplicated, out of order or weeks late, and none may be dropped. The jobs therefore
set no watermark, and each produces the same final table regardless of micro-batch boundaries.
"""
