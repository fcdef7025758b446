"""Restartable jobs that compose operators to read from a workspace and write its output tables."""
