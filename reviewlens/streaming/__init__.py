"""Structured Streaming jobs that incrementally update tables and reports.

Each function starts a query that writes its output and checkpoint under one folder, and returns a ``StreamingResult``.
Restarting on the same folder resumes from the checkpoint with exactly-once semantics. With a trigger ``interval``
such as ``"1 minute"``, the query runs until stopped; without one, it processes the available data and terminates.

No job uses a watermark, because reviews can arrive years late and must still be counted.
"""
