"""Structured Streaming forms of the continuous jobs.

Every stream reads table files as they land (a file source with a declared
schema), keeps its progress in a checkpoint folder, and writes to storage in
a way that a restart neither loses nor doubles: file sinks commit each
micro-batch through their metadata log, and ``foreachBatch`` writers replace
the output of their own batch id. Results never drop late rows: where the
final figure is an aggregate over all history, the stream keeps compact
per-batch partials and the reported figure aggregates them, so late rows
still land in their own date or window.
"""
