"""Generic relational building blocks shared by the reports and sync jobs."""
