FROM $explicit_side_rules UNION ALL FROM $shared_side_rules UNION ALL FROM $default_side_rules
