"""Composite jobs: scorecards, reports, audits and trends."""
