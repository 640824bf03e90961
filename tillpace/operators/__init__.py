"""DataFrame operators the scorecard plans are composed from."""
