-- The install base with its text dates read.
SELECT b.*, r.day AS registration_date, s.day AS rule_start, e.day AS rule_end, a.day AS auto_start
FROM install_base b
LEFT JOIN text_dates r ON r.text = upper(b.registered_text)
LEFT JOIN text_dates s ON s.text = upper(b.rule_start_text)
LEFT JOIN text_dates e ON e.text = upper(b.rule_end_text)
LEFT JOIN text_dates a ON a.text = upper(b.auto_start_text)
