SELECT ga_client_id, session_id, make_timestamp(start_us) AS session_start, channel FROM chans
