"""Sources: the CSV export, the JSON change feed and a paged API reader."""
