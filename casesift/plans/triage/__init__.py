"""Triage queues that prioritise reports by risk score."""
