"""Composed jobs: each reads a folder of input tables and returns one result table."""
