"""Test suite for tallystar."""
