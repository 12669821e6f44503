SELECT * EXCLUDE (modified_at) FROM registry_entries
