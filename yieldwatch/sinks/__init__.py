"""Writers of reports and persisted tables."""
