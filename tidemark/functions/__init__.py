"""Scalar column helpers: time shifts, the write clock, ids, hashes."""
