FROM station_status UNION ALL BY NAME FROM status_legacy
