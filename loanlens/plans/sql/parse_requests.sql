SELECT * EXCLUDE (errors) FROM typed_entries
