"""Jobs that inspect and maintain the graph and metadata stores."""
