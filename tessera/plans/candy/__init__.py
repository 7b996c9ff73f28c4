"""Candy tally jobs: counts of candy colours per state."""
