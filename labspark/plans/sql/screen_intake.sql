-- Whether each distinct request has all eleven fields, a real yyyy-M-d birth date and only known panels.
WITH r AS (SELECT DISTINCT ON (request_id) * FROM intake),
e AS (SELECT request_id, unnest(panel_ids) AS pid FROM r),
bad AS (SELECT DISTINCT request_id FROM e WHERE pid IS NULL OR pid NOT IN (SELECT panel_id FROM panels))
SELECT request_id,
       COALESCE(first_name IS NOT NULL AND last_name IS NOT NULL AND date_of_birth IS NOT NULL
        AND street_number IS NOT NULL AND street_name IS NOT NULL AND street_suffix IS NOT NULL
        AND city IS NOT NULL AND state IS NOT NULL AND zip IS NOT NULL AND email IS NOT NULL AND phone IS NOT NULL
        AND regexp_full_match(date_of_birth, '\d{4}-\d{1,2}-\d{1,2}')
        AND try_strptime(date_of_birth, '%Y-%m-%d') IS NOT NULL
        AND len(panel_ids) > 0
        AND request_id NOT IN (SELECT request_id FROM bad), FALSE) AS complete
FROM r
