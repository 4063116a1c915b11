SELECT token, phone, outcome, resolved_id FROM resolved_optins
