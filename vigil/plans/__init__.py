"""Whole jobs: the warehouse build, the daily batch and its replays."""
