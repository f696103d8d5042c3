"""Tests for the riskledger library."""
