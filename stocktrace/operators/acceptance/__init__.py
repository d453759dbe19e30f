"""Acceptance testing of an agent that answers questions about the data.

The agent is invoked elsewhere. These operators plan its runs, then log and validate its responses.
"""
