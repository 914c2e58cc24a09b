"""Readers and writers for raw exports, stored tables, saved models and logs."""
