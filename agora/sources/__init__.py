"""Readers for the warehouse's inputs: the message stream and the bucket."""
