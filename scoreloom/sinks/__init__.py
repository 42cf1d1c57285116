"""Writers for sorted tables, JSON documents and incrementally merged tables."""
