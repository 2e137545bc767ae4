"""Readers and writers of landed inputs and of the stored game-log table."""
