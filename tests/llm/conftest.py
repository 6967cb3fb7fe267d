"""These tests use the fixtures of the folder above."""
