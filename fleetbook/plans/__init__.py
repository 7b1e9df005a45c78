"""Business reports, documents and sync jobs built from the operators."""
