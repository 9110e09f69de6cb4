"""Row and key operators: conform, rules, keys, bookkeeping, profiling."""
