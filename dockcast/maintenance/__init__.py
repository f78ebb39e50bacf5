"""Batch jobs for table maintenance: backfills, merges, compaction and quarantine."""
