"""Writers: indexed CSV exports, quarantine folders, findings tables, JSON records."""
