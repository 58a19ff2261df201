"""Structured Streaming jobs: continuous staging, core loading and report upkeep."""
