"""Structured Streaming jobs over landed files.

A landing sync drops *arrival* files: Parquet files whose rows are the lines
of whole feed files, each with its listing entry (delivery_id, feed_id,
path, size_bytes, modified_at, listed_at, line_no, line).  The jobs here read
that folder as a file stream with a checkpoint, and each micro-batch is
written idempotently (files already loaded are skipped, and merging a file
twice changes nothing), so a restart neither loses nor doubles rows.
"""
