"""Jobs that read and write a store: loading, maintenance, reporting and publishing."""
