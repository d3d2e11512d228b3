"""Streaming jobs that incrementally update tables as files arrive.

Each job stores a checkpoint next to its table and resumes from it without losing or duplicating data.
Rows may arrive out of order and arbitrarily late, so no watermark is used to drop them.
"""
