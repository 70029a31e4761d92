"""Structured Streaming jobs over landing folders.

Landed feeds arrive as files in a folder; the file source takes them in
landing order, at most ``max_files`` per micro-batch. Every job keeps its
progress in a checkpoint, so a stopped job resumes where it left off, and
writes each micro-batch idempotently (a replayed batch overwrites its own
output), so nothing is lost or doubled across restarts.
"""
