"""Structured Streaming jobs that incrementally update tables, metrics and forecasts.

Each job returns a `DataStreamWriter`; the caller sets a checkpoint location and a trigger and
starts it. No job uses a watermark, because rows can arrive years late and must still be processed.
After a stop or failure, a job restarts from its checkpoint without data loss or duplicates.
"""
