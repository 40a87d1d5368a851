SELECT *, year(dtadfile)::INT AS filing_year FROM arrivals
