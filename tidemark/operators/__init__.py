"""Operators: functions from versioned tables and DataFrames to DataFrames."""
