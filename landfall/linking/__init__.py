"""Record linkage for tables with no reliable join key: by name, location, time or related filings."""
