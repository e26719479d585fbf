"""Relational database jobs. Without connection settings, they run against an in-process database."""
