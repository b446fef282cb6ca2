"""Reading vaults, and reading and writing stored tables."""
