"""Building blocks of the report and of remote status lookups."""
