-- Every violation of the schema's integrity rules, one row per (table, rule, column, row key).
SELECT DISTINCT * FROM (
    SELECT 'analyzers', 'required', 'serial_id', CAST(serial_id AS VARCHAR) FROM analyzers WHERE serial_id IS NULL
    UNION ALL SELECT 'analyzers', 'required', 'make', CAST(serial_id AS VARCHAR) FROM analyzers WHERE make IS NULL
    UNION ALL SELECT 'analyzers', 'required', 'model', CAST(serial_id AS VARCHAR) FROM analyzers WHERE model IS NULL
    UNION ALL SELECT 'analyzers', 'required', 'serial_id', CAST(serial_id AS VARCHAR) FROM analyzers WHERE serial_id = ''
    UNION ALL SELECT 'analyzers', 'required', 'make', CAST(serial_id AS VARCHAR) FROM analyzers WHERE make = ''
    UNION ALL SELECT 'analyzers', 'required', 'model', CAST(serial_id AS VARCHAR) FROM analyzers WHERE model = ''
    UNION ALL SELECT 'panels', 'required', 'panel_id', CAST(panel_id AS VARCHAR) FROM panels WHERE panel_id IS NULL
    UNION ALL SELECT 'panels', 'required', 'panel_name', CAST(panel_id AS VARCHAR) FROM panels WHERE panel_name IS NULL
    UNION ALL SELECT 'panels', 'required', 'container_id', CAST(panel_id AS VARCHAR) FROM panels WHERE container_id IS NULL
    UNION ALL SELECT 'panels', 'required', 'container_type', CAST(panel_id AS VARCHAR) FROM panels WHERE container_type IS NULL
    UNION ALL SELECT 'panels', 'required', 'container_color', CAST(panel_id AS VARCHAR) FROM panels WHERE container_color IS NULL
    UNION ALL SELECT 'panels', 'required', 'sample_type', CAST(panel_id AS VARCHAR) FROM panels WHERE sample_type IS NULL
    UNION ALL SELECT 'panels', 'required', 'panel_charge', CAST(panel_id AS VARCHAR) FROM panels WHERE panel_charge IS NULL
    UNION ALL SELECT 'panels', 'required', 'panel_name', CAST(panel_id AS VARCHAR) FROM panels WHERE panel_name = ''
    UNION ALL SELECT 'panels', 'required', 'container_type', CAST(panel_id AS VARCHAR) FROM panels WHERE container_type = ''
    UNION ALL SELECT 'panels', 'required', 'container_color', CAST(panel_id AS VARCHAR) FROM panels WHERE container_color = ''
    UNION ALL SELECT 'panels', 'required', 'sample_type', CAST(panel_id AS VARCHAR) FROM panels WHERE sample_type = ''
    UNION ALL SELECT 'analytes', 'required', 'analyte_id', CAST(analyte_id AS VARCHAR) FROM analytes WHERE analyte_id IS NULL
    UNION ALL SELECT 'analytes', 'required', 'serial_id', CAST(analyte_id AS VARCHAR) FROM analytes WHERE serial_id IS NULL
    UNION ALL SELECT 'analytes', 'required', 'panel_id', CAST(analyte_id AS VARCHAR) FROM analytes WHERE panel_id IS NULL
    UNION ALL SELECT 'analytes', 'required', 'analyte_name', CAST(analyte_id AS VARCHAR) FROM analytes WHERE analyte_name IS NULL
    UNION ALL SELECT 'analytes', 'required', 'analyte_mean', CAST(analyte_id AS VARCHAR) FROM analytes WHERE analyte_mean IS NULL
    UNION ALL SELECT 'analytes', 'required', 'analyte_sd', CAST(analyte_id AS VARCHAR) FROM analytes WHERE analyte_sd IS NULL
    UNION ALL SELECT 'analytes', 'required', 'units_of_measure', CAST(analyte_id AS VARCHAR) FROM analytes WHERE units_of_measure IS NULL
    UNION ALL SELECT 'analytes', 'required', 'serial_id', CAST(analyte_id AS VARCHAR) FROM analytes WHERE serial_id = ''
    UNION ALL SELECT 'analytes', 'required', 'analyte_name', CAST(analyte_id AS VARCHAR) FROM analytes WHERE analyte_name = ''
    UNION ALL SELECT 'analytes', 'required', 'units_of_measure', CAST(analyte_id AS VARCHAR) FROM analytes WHERE units_of_measure = ''
    UNION ALL SELECT 'qc_analytes', 'required', 'qc_analyte_id', CAST(qc_analyte_id AS VARCHAR) FROM qc_analytes WHERE qc_analyte_id IS NULL
    UNION ALL SELECT 'qc_analytes', 'required', 'qc_panel_id', CAST(qc_analyte_id AS VARCHAR) FROM qc_analytes WHERE qc_panel_id IS NULL
    UNION ALL SELECT 'qc_analytes', 'required', 'analyte_id', CAST(qc_analyte_id AS VARCHAR) FROM qc_analytes WHERE analyte_id IS NULL
    UNION ALL SELECT 'qc_analytes', 'required', 'serial_id', CAST(qc_analyte_id AS VARCHAR) FROM qc_analytes WHERE serial_id IS NULL
    UNION ALL SELECT 'qc_analytes', 'required', 'panel_id', CAST(qc_analyte_id AS VARCHAR) FROM qc_analytes WHERE panel_id IS NULL
    UNION ALL SELECT 'qc_analytes', 'required', 'qc_level', CAST(qc_analyte_id AS VARCHAR) FROM qc_analytes WHERE qc_level IS NULL
    UNION ALL SELECT 'qc_analytes', 'required', 'manager_id', CAST(qc_analyte_id AS VARCHAR) FROM qc_analytes WHERE manager_id IS NULL
    UNION ALL SELECT 'qc_analytes', 'required', 'qc_range_low', CAST(qc_analyte_id AS VARCHAR) FROM qc_analytes WHERE qc_range_low IS NULL
    UNION ALL SELECT 'qc_analytes', 'required', 'qc_mean', CAST(qc_analyte_id AS VARCHAR) FROM qc_analytes WHERE qc_mean IS NULL
    UNION ALL SELECT 'qc_analytes', 'required', 'qc_range_high', CAST(qc_analyte_id AS VARCHAR) FROM qc_analytes WHERE qc_range_high IS NULL
    UNION ALL SELECT 'qc_analytes', 'required', 'serial_id', CAST(qc_analyte_id AS VARCHAR) FROM qc_analytes WHERE serial_id = ''
    UNION ALL SELECT 'qc_analytes', 'required', 'qc_level', CAST(qc_analyte_id AS VARCHAR) FROM qc_analytes WHERE qc_level = ''
    UNION ALL SELECT 'qc_analytes', 'required', 'manager_id', CAST(qc_analyte_id AS VARCHAR) FROM qc_analytes WHERE manager_id = ''
    UNION ALL SELECT 'employees', 'required', 'employee_id', CAST(employee_id AS VARCHAR) FROM employees WHERE employee_id IS NULL
    UNION ALL SELECT 'employees', 'required', 'location_site', CAST(employee_id AS VARCHAR) FROM employees WHERE location_site IS NULL
    UNION ALL SELECT 'employees', 'required', 'contact_id', CAST(employee_id AS VARCHAR) FROM employees WHERE contact_id IS NULL
    UNION ALL SELECT 'employees', 'required', 'record_id', CAST(employee_id AS VARCHAR) FROM employees WHERE record_id IS NULL
    UNION ALL SELECT 'employees', 'required', 'manager_id', CAST(employee_id AS VARCHAR) FROM employees WHERE manager_id IS NULL
    UNION ALL SELECT 'employees', 'required', 'first_name', CAST(employee_id AS VARCHAR) FROM employees WHERE first_name IS NULL
    UNION ALL SELECT 'employees', 'required', 'last_name', CAST(employee_id AS VARCHAR) FROM employees WHERE last_name IS NULL
    UNION ALL SELECT 'employees', 'required', 'salary', CAST(employee_id AS VARCHAR) FROM employees WHERE salary IS NULL
    UNION ALL SELECT 'employees', 'required', 'location_site', CAST(employee_id AS VARCHAR) FROM employees WHERE location_site = ''
    UNION ALL SELECT 'employees', 'required', 'certification', CAST(employee_id AS VARCHAR) FROM employees WHERE certification = ''
    UNION ALL SELECT 'employees', 'required', 'manager_id', CAST(employee_id AS VARCHAR) FROM employees WHERE manager_id = ''
    UNION ALL SELECT 'employees', 'required', 'first_name', CAST(employee_id AS VARCHAR) FROM employees WHERE first_name = ''
    UNION ALL SELECT 'employees', 'required', 'last_name', CAST(employee_id AS VARCHAR) FROM employees WHERE last_name = ''
    UNION ALL SELECT 'employees', 'required', 'department', CAST(employee_id AS VARCHAR) FROM employees WHERE department = ''
    UNION ALL SELECT 'samples', 'required', 'barcode_id', CAST(barcode_id AS VARCHAR) FROM samples WHERE barcode_id IS NULL
    UNION ALL SELECT 'samples', 'required', 'order_id', CAST(barcode_id AS VARCHAR) FROM samples WHERE order_id IS NULL
    UNION ALL SELECT 'samples', 'required', 'employee_id', CAST(barcode_id AS VARCHAR) FROM samples WHERE employee_id IS NULL
    UNION ALL SELECT 'samples', 'required', 'customer_id', CAST(barcode_id AS VARCHAR) FROM samples WHERE customer_id IS NULL
    UNION ALL SELECT 'samples', 'required', 'collection_date', CAST(barcode_id AS VARCHAR) FROM samples WHERE collection_date IS NULL
    UNION ALL SELECT 'samples', 'required', 'collection_time', CAST(barcode_id AS VARCHAR) FROM samples WHERE collection_time IS NULL
    UNION ALL SELECT 'qc_values', 'required', 'qc_value_id', CAST(qc_value_id AS VARCHAR) FROM qc_values WHERE qc_value_id IS NULL
    UNION ALL SELECT 'qc_values', 'required', 'qc_analyte_id', CAST(qc_value_id AS VARCHAR) FROM qc_values WHERE qc_analyte_id IS NULL
    UNION ALL SELECT 'qc_values', 'required', 'qc_value', CAST(qc_value_id AS VARCHAR) FROM qc_values WHERE qc_value IS NULL
    UNION ALL SELECT 'qc_values', 'required', 'qc_date', CAST(qc_value_id AS VARCHAR) FROM qc_values WHERE qc_date IS NULL
    UNION ALL SELECT 'qc_values', 'required', 'qc_time', CAST(qc_value_id AS VARCHAR) FROM qc_values WHERE qc_time IS NULL
    UNION ALL SELECT 'contacts', 'required', 'contact_id', CAST(contact_id AS VARCHAR) FROM contacts WHERE contact_id IS NULL
    UNION ALL SELECT 'contacts', 'required', 'street_number', CAST(contact_id AS VARCHAR) FROM contacts WHERE street_number IS NULL
    UNION ALL SELECT 'contacts', 'required', 'street_name', CAST(contact_id AS VARCHAR) FROM contacts WHERE street_name IS NULL
    UNION ALL SELECT 'contacts', 'required', 'street_suffix', CAST(contact_id AS VARCHAR) FROM contacts WHERE street_suffix IS NULL
    UNION ALL SELECT 'contacts', 'required', 'city', CAST(contact_id AS VARCHAR) FROM contacts WHERE city IS NULL
    UNION ALL SELECT 'contacts', 'required', 'state', CAST(contact_id AS VARCHAR) FROM contacts WHERE state IS NULL
    UNION ALL SELECT 'contacts', 'required', 'zip', CAST(contact_id AS VARCHAR) FROM contacts WHERE zip IS NULL
    UNION ALL SELECT 'contacts', 'required', 'email', CAST(contact_id AS VARCHAR) FROM contacts WHERE email IS NULL
    UNION ALL SELECT 'patients', 'required', 'customer_id', CAST(customer_id AS VARCHAR) FROM patients WHERE customer_id IS NULL
    UNION ALL SELECT 'patients', 'required', 'contact_id', CAST(customer_id AS VARCHAR) FROM patients WHERE contact_id IS NULL
    UNION ALL SELECT 'lab_orders', 'required', 'order_id', CAST(order_id AS VARCHAR) FROM lab_orders WHERE order_id IS NULL
    UNION ALL SELECT 'qc_analytes', 'domain', 'qc_level', CAST(qc_analyte_id AS VARCHAR) FROM qc_analytes WHERE qc_level NOT IN ('1', '2', '3')
    UNION ALL SELECT 'qc_analytes', 'range', 'qc_range_low', CAST(qc_analyte_id AS VARCHAR) FROM qc_analytes WHERE qc_range_low <= 0
    UNION ALL SELECT 'qc_analytes', 'range', 'qc_mean', CAST(qc_analyte_id AS VARCHAR) FROM qc_analytes WHERE qc_mean <= 0
    UNION ALL SELECT 'qc_analytes', 'range', 'qc_range_high', CAST(qc_analyte_id AS VARCHAR) FROM qc_analytes WHERE qc_range_high <= 0
    UNION ALL SELECT 'qc_values', 'range', 'qc_value', CAST(qc_value_id AS VARCHAR) FROM qc_values WHERE qc_value <= 0
    UNION ALL SELECT 'panels', 'range', 'panel_charge', CAST(panel_id AS VARCHAR) FROM panels WHERE panel_charge <= 0
    UNION ALL SELECT 'employees', 'range', 'salary', CAST(employee_id AS VARCHAR) FROM employees WHERE salary <= 20000
    UNION ALL SELECT 'employees', 'pattern', 'first_name', CAST(employee_id AS VARCHAR) FROM employees WHERE NOT regexp_matches(first_name, '^[A-Z]')
    UNION ALL SELECT 'employees', 'pattern', 'last_name', CAST(employee_id AS VARCHAR) FROM employees WHERE NOT regexp_matches(last_name, '^[A-Z]')
    UNION ALL SELECT 'analyzers', 'unique', 'serial_id', CAST(serial_id AS VARCHAR) FROM analyzers GROUP BY serial_id HAVING serial_id IS NULL OR count(*) > 1
    UNION ALL SELECT 'panels', 'unique', 'panel_id', CAST(panel_id AS VARCHAR) FROM panels GROUP BY panel_id HAVING panel_id IS NULL OR count(*) > 1
    UNION ALL SELECT 'analytes', 'unique', 'analyte_id', CAST(analyte_id AS VARCHAR) FROM analytes GROUP BY analyte_id HAVING analyte_id IS NULL OR count(*) > 1
    UNION ALL SELECT 'qc_analytes', 'unique', 'qc_analyte_id', CAST(qc_analyte_id AS VARCHAR) FROM qc_analytes GROUP BY qc_analyte_id HAVING qc_analyte_id IS NULL OR count(*) > 1
    UNION ALL SELECT 'employees', 'unique', 'employee_id', CAST(employee_id AS VARCHAR) FROM employees GROUP BY employee_id HAVING employee_id IS NULL OR count(*) > 1
    UNION ALL SELECT 'patients', 'unique', 'customer_id', CAST(customer_id AS VARCHAR) FROM patients GROUP BY customer_id HAVING customer_id IS NULL OR count(*) > 1
    UNION ALL SELECT 'contacts', 'unique', 'contact_id', CAST(contact_id AS VARCHAR) FROM contacts GROUP BY contact_id HAVING contact_id IS NULL OR count(*) > 1
    UNION ALL SELECT 'lab_orders', 'unique', 'order_id', CAST(order_id AS VARCHAR) FROM lab_orders GROUP BY order_id HAVING order_id IS NULL OR count(*) > 1
    UNION ALL SELECT 'samples', 'unique', 'barcode_id', CAST(barcode_id AS VARCHAR) FROM samples GROUP BY barcode_id HAVING barcode_id IS NULL OR count(*) > 1
    UNION ALL SELECT 'qc_values', 'unique', 'qc_value_id', CAST(qc_value_id AS VARCHAR) FROM qc_values GROUP BY qc_value_id HAVING qc_value_id IS NULL OR count(*) > 1
    UNION ALL SELECT 'lab_orders', 'reference', 'customer_id', CAST(order_id AS VARCHAR) FROM lab_orders WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM patients WHERE customer_id IS NOT NULL)
    UNION ALL SELECT 'samples', 'reference', 'customer_id', CAST(barcode_id AS VARCHAR) FROM samples WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM patients WHERE customer_id IS NOT NULL)
    UNION ALL SELECT 'lab_orders', 'reference', 'panel_id', CAST(order_id AS VARCHAR) FROM lab_orders WHERE panel_id IS NOT NULL AND panel_id NOT IN (SELECT panel_id FROM panels WHERE panel_id IS NOT NULL)
    UNION ALL SELECT 'analytes', 'reference', 'panel_id', CAST(analyte_id AS VARCHAR) FROM analytes WHERE panel_id IS NOT NULL AND panel_id NOT IN (SELECT panel_id FROM panels WHERE panel_id IS NOT NULL)
    UNION ALL SELECT 'qc_analytes', 'reference', 'panel_id', CAST(qc_analyte_id AS VARCHAR) FROM qc_analytes WHERE panel_id IS NOT NULL AND panel_id NOT IN (SELECT panel_id FROM panels WHERE panel_id IS NOT NULL)
    UNION ALL SELECT 'samples', 'reference', 'order_id', CAST(barcode_id AS VARCHAR) FROM samples WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM lab_orders WHERE order_id IS NOT NULL)
    UNION ALL SELECT 'samples', 'reference', 'employee_id', CAST(barcode_id AS VARCHAR) FROM samples WHERE employee_id IS NOT NULL AND employee_id NOT IN (SELECT employee_id FROM employees WHERE employee_id IS NOT NULL)
    UNION ALL SELECT 'qc_analytes', 'reference', 'analyte_id', CAST(qc_analyte_id AS VARCHAR) FROM qc_analytes WHERE analyte_id IS NOT NULL AND analyte_id NOT IN (SELECT analyte_id FROM analytes WHERE analyte_id IS NOT NULL)
    UNION ALL SELECT 'patients', 'reference', 'contact_id', CAST(customer_id AS VARCHAR) FROM patients WHERE contact_id IS NOT NULL AND contact_id NOT IN (SELECT contact_id FROM contacts WHERE contact_id IS NOT NULL)
    UNION ALL SELECT 'employees', 'reference', 'contact_id', CAST(employee_id AS VARCHAR) FROM employees WHERE contact_id IS NOT NULL AND contact_id NOT IN (SELECT contact_id FROM contacts WHERE contact_id IS NOT NULL)
    UNION ALL SELECT 'qc_values', 'reference', 'qc_analyte_id', CAST(qc_value_id AS VARCHAR) FROM qc_values WHERE qc_analyte_id IS NOT NULL AND qc_analyte_id NOT IN (SELECT qc_analyte_id FROM qc_analytes WHERE qc_analyte_id IS NOT NULL)
    UNION ALL SELECT 'analytes', 'reference', 'serial_id', CAST(analyte_id AS VARCHAR) FROM analytes WHERE serial_id IS NOT NULL AND serial_id NOT IN (SELECT serial_id FROM analyzers WHERE serial_id IS NOT NULL)
    UNION ALL SELECT 'qc_analytes', 'reference', 'serial_id', CAST(qc_analyte_id AS VARCHAR) FROM qc_analytes WHERE serial_id IS NOT NULL AND serial_id NOT IN (SELECT serial_id FROM analyzers WHERE serial_id IS NOT NULL)
) AS v(table_name, rule, column_name, row_key)
