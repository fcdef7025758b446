"""Structured Streaming jobs.

Sources can revise data long after the observation date, so these jobs use no watermarks and never drop late rows.
Results are independent of arrival order, batch size and duplicates, and every job resumes from its checkpoint.
"""
