SELECT * FROM report_totals
