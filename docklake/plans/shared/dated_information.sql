SELECT *, timezone('UTC', snapshot_ts)::DATE AS date FROM station_information
