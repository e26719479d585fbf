"""Batch jobs that apply the generic operators to the voyage warehouse's data model."""
