"""Fleet-level analytics: versions, run hours, the registry, locations and map selections."""
