"""Test data, table assertions and brute-force reference implementations."""
