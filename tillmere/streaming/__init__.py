"""Structured Streaming jobs that maintain and monitor the bronze, silver and gold layers.

Each job takes a streaming DataFrame and returns a ``DataStreamWriter``; the caller sets the checkpoint location and
trigger. Corrections can arrive a year late, so no job uses a watermark to drop rows. Where possible, state is kept
in tables partitioned by order date, so each micro-batch reads only the partitions it affects.
"""
