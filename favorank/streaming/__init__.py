"""Structured Streaming jobs.

``sources``    rating rows and export files arriving in folders
``batches``    a folder of rows per micro-batch, and the newest row of each key
``jobs``       the streaming report, upsert, validation, dedup, daily counts and file ingest
"""
