"""Read-only reports on the market, the feed, the store and job history."""
