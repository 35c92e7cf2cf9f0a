"""Readers of input tables, date spines and writers of stored tables."""
