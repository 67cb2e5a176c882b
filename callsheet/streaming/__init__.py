"""Streaming jobs that update tables incrementally instead of rebuilding them.

No job uses a watermark, because rows can arrive weeks late and must still be counted. Each job produces exactly the
same result as its batch counterpart, regardless of how rows are split into micro-batches.
"""
