"""Structured Streaming versions of the ingestion jobs.

Each stream reads arriving rows (stored responses, landed files, chart rows)
with a checkpoint, and its ``foreachBatch`` handler uses the micro-batch only
to learn which load dates or movie codes it touches. Every touched load date
is then replaced whole from the best delivery seen so far, so the final
tables do not depend on batch boundaries, stops or restarts.
"""
