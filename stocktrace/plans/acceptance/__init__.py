"""Acceptance tests for a question-answering agent."""
