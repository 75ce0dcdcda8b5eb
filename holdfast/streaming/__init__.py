"""Structured Streaming jobs that process files as they arrive in input folders.

Each job stores its checkpoint in its output folder. When restarted with the same folder, it resumes without losing
or duplicating rows. No job uses a watermark: late rows are always processed, and duplicates are detected no matter
how long after the original they arrive.
"""
