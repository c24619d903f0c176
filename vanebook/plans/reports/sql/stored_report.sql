-- uses: report_cells
SELECT cells[1] AS object_number, cells[2] AS status_text, cells[3] AS status_from
FROM report_cells
WHERE report_name = 'latest_status'
