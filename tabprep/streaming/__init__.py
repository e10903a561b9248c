"""Structured Streaming jobs over arriving export records, text lines and survey cells.

Every job keeps its progress in a checkpoint folder and writes through an exactly-once
path (the file sink, or ``foreachBatch`` writes keyed by batch id that a replay
rewrites identically), so a stopped job restarts without loss or double counting.
"""
