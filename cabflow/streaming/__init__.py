"""Structured Streaming jobs over folders where trip files keep arriving.

All jobs accept files of any age (no watermark drops rows), keep their progress in
a checkpoint under the shared root, and write sinks so that a restart or a
replayed micro-batch adds no duplicates.
"""
