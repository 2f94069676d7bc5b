"""Batch write jobs: loads, backfills, feed merges, table layouts and the full rebuild.

Every job can be interrupted at any point and safely rerun.
"""
