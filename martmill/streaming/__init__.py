"""Streaming jobs that incrementally update the raw table, dimensions, fact table and marts.

Each job takes a streaming DataFrame from any replayable source and a dedicated folder for its
tables and checkpoint. When restarted on the same folder, it resumes from that checkpoint. No
watermarks are used, so late-arriving sales are never dropped.
"""
