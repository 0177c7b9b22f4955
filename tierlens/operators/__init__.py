"""DataFrame-to-DataFrame operators over replays and player rows."""
