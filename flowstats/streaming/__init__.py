"""Structured Streaming jobs. Each reads a stream, keeps its progress in a
checkpoint below the shared folder, and lands results so that a retried or
replayed micro-batch changes nothing."""
