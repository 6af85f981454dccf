SELECT run_id, entry_kind, entry_key, entry_id, text_value, number_value, logged_at FROM {{_current_entries}}
