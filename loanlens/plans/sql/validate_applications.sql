SELECT request_id, entry_no, errors = [] AS is_valid, errors FROM typed_entries
