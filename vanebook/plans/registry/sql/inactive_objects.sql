-- uses: unended_inactive_periods
SELECT object_number, valid_from AS inactive_from, valid_to AS inactive_to
FROM unended_inactive_periods JOIN registry_objects USING (object_id)
