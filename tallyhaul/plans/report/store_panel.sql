SELECT * EXCLUDE (record_no) FROM ($numbered_panel)
