"""Readers and writers for raw input files, files exchanged between stages and persisted tables."""
