SELECT object_id, row_number() OVER (PARTITION BY object_id ORDER BY valid_to DESC, status_id DESC) AS rank_no,
       status_id, status_text, valid_to
FROM object_statuses JOIN status_codes USING (status_code)
WHERE valid_to IS NOT NULL
