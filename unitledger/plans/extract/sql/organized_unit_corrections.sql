SELECT u.unit_row_id, u.order_number,
       IF(c.changed, c.new_cost, u.cost_amount)::DECIMAL(18,4) AS cost_amount,
       IF(l.unit_row_id IS NULL, u.contract_number, l.license_number) AS contract_number,
       IF(c.changed OR l.unit_row_id IS NOT NULL AND l.license_number IS DISTINCT FROM u.contract_number,
          'N', u.sent_flag) AS sent_flag
FROM order_units u
LEFT JOIN refresh_unit_costs c ON c.unit_row_id = u.unit_row_id
LEFT JOIN assign_license_numbers l ON l.unit_row_id = u.unit_row_id
