"""DataFrame -> DataFrame transforms: cleaning, facts, marts and checks."""
