-- uses: report_cells
SELECT report_name, 1 AS run_order,
       cells[1] AS col_1, cells[2] AS col_2, cells[3] AS col_3, cells[4] AS col_4, cells[5] AS col_5
FROM report_cells
WHERE report_name = 'open_statuses_without_plan'
