SELECT seq, parsed_time AS report_time, parsed_eta AS eta FROM reports
