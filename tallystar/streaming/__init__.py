"""Structured Streaming jobs that keep stored tables up to date between full loads.

No job uses a watermark, because an order line counts toward its order date however late it arrives. Each
job stores its checkpoint next to its table, so it resumes when restarted with the same location.
"""
