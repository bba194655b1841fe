"""Structured Streaming jobs over landing tables.

Each job reads a landing folder as a file stream and processes micro-batches with
foreachBatch.  A batch appends its rows, and the changes that follow from them, to
tables of chainlens.sources.state.  Progress is tracked in the stream's checkpoint,
so a restart resumes after the last finished batch; a batch that runs again after a
stop writes the same rows again, and these count once.
"""
