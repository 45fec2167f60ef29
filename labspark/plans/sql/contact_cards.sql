-- Contact card of every patient; missing parts print as None.
SELECT p.customer_id,
       COALESCE(p.first_name, 'None') || ' ' || COALESCE(p.last_name, 'None') AS name_line,
       CASE WHEN c.contact_id IS NOT NULL THEN COALESCE(c.street_number, 'None') || '  ' || COALESCE(c.street_name, 'None')
            || ' ' || COALESCE(c.street_suffix, 'None') END AS street_line,
       CASE WHEN c.contact_id IS NOT NULL THEN COALESCE(c.city, 'None') || '  ' || COALESCE(c.state, 'None')
            || ' ' || COALESCE(c.zip, 'None') END AS city_line,
       CASE WHEN c.contact_id IS NOT NULL THEN COALESCE(c.phone_number, 'None') END AS phone,
       CASE WHEN c.contact_id IS NOT NULL THEN COALESCE(c.email, 'None') END AS email
FROM patients p LEFT JOIN contacts c ON c.contact_id = p.contact_id
