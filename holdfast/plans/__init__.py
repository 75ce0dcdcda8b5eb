"""Batch jobs. Each reads from input paths, writes named outputs to a folder, and is safe to rerun."""
