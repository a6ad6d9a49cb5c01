"""Structured Streaming pipelines and sinks.

Stream jobs are functions from a streaming DataFrame to a streaming DataFrame, so
the same decoding and enrichment run on a live source or, in tests, on a folder
of landed files. Sinks write with a checkpoint so a stopped query resumes from
its last committed batch.
"""
