"""Structured Streaming jobs: landing typed order lines, quarantine on arrival,
staging load days as they complete, keeping the daily mart current, and taking
only new rows from growing spreadsheet reads. Every query checkpoints its progress,
so a restart resumes without loss or repeats."""
