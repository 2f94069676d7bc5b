"""Streaming jobs that update tables incrementally as records arrive.

Results do not depend on batch boundaries, arrival order or restarts. Feed records can arrive
arbitrarily late, so no job uses a watermark, which would drop late data.
"""
