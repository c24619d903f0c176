-- uses: latest_status_rows
SELECT object_number, status_text, valid_from AS status_from
FROM latest_status_rows JOIN registry_objects USING (object_id) JOIN status_codes USING (status_code)
