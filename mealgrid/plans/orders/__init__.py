"""Order form jobs: validation, merged tables, totals and trends."""
