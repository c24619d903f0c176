-- uses: report_cells
SELECT report_name, run_order, cells[1] AS col_1, cells[2] AS col_2, cells[3] AS col_3
FROM report_cells
JOIN (
    VALUES ('current_previous_status', 1), ('inactive_objects', 2), ('latest_status', 3), ('objects_without_plan', 4)
) standard(report_name, run_order) USING (report_name)
