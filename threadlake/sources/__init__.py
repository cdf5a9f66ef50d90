"""Sources: lake tables, the Bronze page parser and the paged search data source."""
