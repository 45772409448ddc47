"""DataFrame operators: conform, flag, score, deduplicate, compare, reconcile."""
