"""Structured Streaming jobs that update tables incrementally.

Prices can arrive months late and must still be processed, so no watermark could safely evict
state. The jobs therefore keep their state in tables and read only the part that a batch affects,
rather than using a state store that would grow with the full history.
"""
