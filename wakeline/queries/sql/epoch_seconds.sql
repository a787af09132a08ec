SELECT seq, epoch(parsed_time)::BIGINT AS m FROM reports
