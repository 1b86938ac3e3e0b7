"""Readers and writers: feed tables, CSV deliveries, dated snapshots and reports."""
