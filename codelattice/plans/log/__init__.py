"""Jobs that decode, audit and monitor the message log and its consumers."""
