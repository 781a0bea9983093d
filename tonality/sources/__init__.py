"""Readers and writers for review data, stored splits and reports."""
