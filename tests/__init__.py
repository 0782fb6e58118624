"""Tests for the ledgermend library."""
