SELECT visatype, count(*) AS arrivals FROM arrivals GROUP BY visatype
