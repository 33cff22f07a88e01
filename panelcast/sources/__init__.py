"""Readers and writers for station text files, input tables and stored tables."""
