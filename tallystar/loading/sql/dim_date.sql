SELECT strftime(d, '%Y%m%d')::INT AS date_key, d AS calendar_date, year(d)::INT AS year,
       quarter(d)::INT AS quarter, 'Q' || quarter(d) AS quarter_name,
       year(d) || '-Q' || quarter(d) AS year_quarter, month(d)::INT AS month_number,
       strftime(d, '%B') AS month_name, strftime(d, '%b') AS month_short,
       strftime(d, '%b %Y') AS month_year, strftime(d, '%Y%m')::INT AS month_year_sort,
       strftime(d, '%A') AS day_name, isodow(d)::INT AS day_of_week, isodow(d) >= 6 AS is_weekend
FROM calendar_days AS days(d)
