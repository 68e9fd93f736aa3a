SELECT application_id, prediction, adverse_action_reasons FROM decided_forms WHERE entry_no = -1
