"""Incremental and streaming loads of the order export."""
