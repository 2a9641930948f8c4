SELECT return_id, status, new_status AS next_status, name AS next_name
FROM card_returns JOIN workflow_edges ON old_status = status JOIN code_names ON kind = 'STATUS' AND code = new_status
