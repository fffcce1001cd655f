"""Batch validation, scoring and ranking of all teams' prediction files.

Invalid input is reported as data rather than raised, so one team's malformed file never blocks scoring for the others.
"""
