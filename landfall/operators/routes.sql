SELECT cicid AS record, i94res AS origin, i94port AS port, i94addr AS destination FROM arrivals
