"""Structured Streaming jobs for rows that keep arriving.

Each job reads a raw table as a file stream with its fixed schema, keeps its
progress in a checkpoint folder (so a stop and restart neither loses nor
repeats rows), and writes to a file sink whose commit log makes the output
exactly-once. ``run_available`` drives a job over everything currently in
the source and stops, which is also how batch back-fills use them.
"""
