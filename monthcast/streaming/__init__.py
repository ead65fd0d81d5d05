"""Structured Streaming versions of the ingest and the profiles.

The sale feed lands as Parquet files in a folder; ``sales_stream`` reads it
with the declared raw schema. Every query keeps its progress in a checkpoint
folder, so a stopped query resumes where it left off, and every sink is
either Spark's exactly-once file sink or a change log whose readers take the
newest version of each key, so a replayed micro-batch never doubles a row.
"""
