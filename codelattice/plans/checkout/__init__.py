"""Jobs that turn a checkout into graph records and messages."""
