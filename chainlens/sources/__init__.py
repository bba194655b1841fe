"""Readers and writers: landing tables, the clean feed, snapshots, sheets and workbooks."""
