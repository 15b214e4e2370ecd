"""Parse raw distributor point-of-sale files into validated resale lines."""
