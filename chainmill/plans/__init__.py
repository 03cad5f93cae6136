"""Batch jobs that update a store. Each can be safely interrupted at any point and rerun."""
