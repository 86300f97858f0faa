"""Declared table schemas, stored versioned tables and generated rows."""
