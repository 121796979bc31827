"""Where rows come from and go to: the feed, CSV extracts, staging, warehouse storage, reports."""
