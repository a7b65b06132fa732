"""Structured Streaming forms of the event-driven jobs.

Every stream here has a batch form elsewhere in the package and is built
to end in the same result: sources are read in arrival (seq) order, copies
are dropped by call id, outputs are checkpointed, and ``foreachBatch``
writers overwrite their own batch folder so a retried batch replaces
rather than repeats its output.
"""
