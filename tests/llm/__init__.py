"""Tests for the training-data jobs. All texts, people, addresses and credentials are synthetic."""
