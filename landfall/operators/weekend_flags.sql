SELECT *, isodow(date) >= 6 AS is_weekend FROM $arrival_dates
