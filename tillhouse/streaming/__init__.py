"""Structured Streaming jobs that incrementally update stored tables as sales arrive.

No job sets a watermark, because a sale may arrive months late and must still be counted. Each job
keeps its checkpoint in its target store and writes idempotently, so a replayed micro-batch creates
no duplicates and the job can be stopped and restarted at any time.
"""
