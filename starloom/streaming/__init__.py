"""Structured Streaming variants of the fact load, daily revenue and
de-duplication.  Every query keeps its progress and state in a checkpoint
folder, so a restart neither loses nor repeats rows."""
