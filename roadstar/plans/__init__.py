"""Jobs and queries over the accident model, each a DataFrame plan."""
