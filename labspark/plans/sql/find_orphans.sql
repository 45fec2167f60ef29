-- Rows whose non-null foreign key names no parent, counted per child table, column and missing key.
WITH fk AS (
    SELECT 'lab_orders' AS table_name, 'customer_id' AS column_name, CAST(customer_id AS VARCHAR) AS k FROM lab_orders
      WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM patients WHERE customer_id IS NOT NULL)
    UNION ALL SELECT 'samples', 'customer_id', CAST(customer_id AS VARCHAR) FROM samples
      WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM patients WHERE customer_id IS NOT NULL)
    UNION ALL SELECT 'lab_orders', 'panel_id', CAST(panel_id AS VARCHAR) FROM lab_orders
      WHERE panel_id IS NOT NULL AND panel_id NOT IN (SELECT panel_id FROM panels WHERE panel_id IS NOT NULL)
    UNION ALL SELECT 'analytes', 'panel_id', CAST(panel_id AS VARCHAR) FROM analytes
      WHERE panel_id IS NOT NULL AND panel_id NOT IN (SELECT panel_id FROM panels WHERE panel_id IS NOT NULL)
    UNION ALL SELECT 'qc_analytes', 'panel_id', CAST(panel_id AS VARCHAR) FROM qc_analytes
      WHERE panel_id IS NOT NULL AND panel_id NOT IN (SELECT panel_id FROM panels WHERE panel_id IS NOT NULL)
    UNION ALL SELECT 'samples', 'order_id', CAST(order_id AS VARCHAR) FROM samples
      WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM lab_orders WHERE order_id IS NOT NULL)
    UNION ALL SELECT 'customer_tests', 'order_id', CAST(order_id AS VARCHAR) FROM customer_tests
      WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM lab_orders WHERE order_id IS NOT NULL)
    UNION ALL SELECT 'samples', 'employee_id', CAST(employee_id AS VARCHAR) FROM samples
      WHERE employee_id IS NOT NULL AND employee_id NOT IN (SELECT employee_id FROM employees WHERE employee_id IS NOT NULL)
    UNION ALL SELECT 'customer_tests', 'employee_id', CAST(employee_id AS VARCHAR) FROM customer_tests
      WHERE employee_id IS NOT NULL AND employee_id NOT IN (SELECT employee_id FROM employees WHERE employee_id IS NOT NULL)
    UNION ALL SELECT 'customer_tests', 'analyte_id', CAST(analyte_id AS VARCHAR) FROM customer_tests
      WHERE analyte_id IS NOT NULL AND analyte_id NOT IN (SELECT analyte_id FROM analytes WHERE analyte_id IS NOT NULL)
    UNION ALL SELECT 'qc_analytes', 'analyte_id', CAST(analyte_id AS VARCHAR) FROM qc_analytes
      WHERE analyte_id IS NOT NULL AND analyte_id NOT IN (SELECT analyte_id FROM analytes WHERE analyte_id IS NOT NULL)
    UNION ALL SELECT 'patients', 'contact_id', CAST(contact_id AS VARCHAR) FROM patients
      WHERE contact_id IS NOT NULL AND contact_id NOT IN (SELECT contact_id FROM contacts WHERE contact_id IS NOT NULL)
    UNION ALL SELECT 'employees', 'contact_id', CAST(contact_id AS VARCHAR) FROM employees
      WHERE contact_id IS NOT NULL AND contact_id NOT IN (SELECT contact_id FROM contacts WHERE contact_id IS NOT NULL)
    UNION ALL SELECT 'qc_values', 'qc_analyte_id', CAST(qc_analyte_id AS VARCHAR) FROM qc_values
      WHERE qc_analyte_id IS NOT NULL AND qc_analyte_id NOT IN (SELECT qc_analyte_id FROM qc_analytes WHERE qc_analyte_id IS NOT NULL)
    UNION ALL SELECT 'analytes', 'serial_id', serial_id FROM analytes
      WHERE serial_id IS NOT NULL AND serial_id NOT IN (SELECT serial_id FROM analyzers WHERE serial_id IS NOT NULL)
    UNION ALL SELECT 'qc_analytes', 'serial_id', serial_id FROM qc_analytes
      WHERE serial_id IS NOT NULL AND serial_id NOT IN (SELECT serial_id FROM analyzers WHERE serial_id IS NOT NULL)
)
SELECT table_name, column_name, k AS missing_key, count(*) AS n_rows FROM fk GROUP BY 1, 2, 3
