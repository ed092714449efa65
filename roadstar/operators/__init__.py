"""Schema-generic DataFrame operators: keys, lookups, first-in-order, checks, profiles."""
