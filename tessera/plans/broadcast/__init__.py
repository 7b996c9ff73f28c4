"""Broadcast-log jobs: a fact log of aired entries with channel, category
and programme-class dimensions."""
