"""Reading raw landing tables, CSV hand-off and stored snapshot tables."""
