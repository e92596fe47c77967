"""Readers for raw inputs and writers for ordered exports and streams."""
