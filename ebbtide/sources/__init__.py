"""Jobs that clean, store and export market and broker data."""
