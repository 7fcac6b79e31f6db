"""Reusable DataFrame operators: dimension joins, newest-row picks, rollups and flows."""
