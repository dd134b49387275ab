SELECT * EXCLUDE (run_id) FROM student_rule_counts WHERE run_id IS NULL
