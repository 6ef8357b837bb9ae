"""DataFrame operators: marts, merges, quality checks, feed monitors and run history."""
