"""DataFrame operators: cleaning, lookups, keys, ranking and hierarchies."""
