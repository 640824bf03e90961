"""Incremental refresh of the scorecard on Structured Streaming."""

from tillpace.streaming.refresh import RefreshFolders, ScorecardRefresh

__all__ = ["RefreshFolders", "ScorecardRefresh"]
