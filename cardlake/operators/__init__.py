"""DataFrame operators: staging, fact loads, histories, lookups, sequences and fraud rules."""
