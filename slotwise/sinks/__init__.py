"""Writers of change events: contract JSON lines, appended files, replay-safe tables."""
