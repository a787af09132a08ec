SELECT vessel_mmsi, report_time, mobile_type, nav_status FROM named_messages
