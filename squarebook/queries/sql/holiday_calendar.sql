WITH days AS (
    SELECT currency,
           unnest(generate_series(DATE '2025-03-01', DATE '2025-06-30', INTERVAL 1 DAY))::DATE AS calendar_date
    FROM (SELECT DISTINCT currency FROM currency_countries)
), judged AS (
    SELECT *,
           (SELECT count(DISTINCT country) FROM currency_countries c JOIN public_holidays USING (country)
            WHERE c.currency = days.currency AND holiday_date = calendar_date) AS closed_countries
    FROM days
)
SELECT *, isodow(calendar_date) <= 5 AND closed_countries = 0 AS is_business_day,
       (SELECT max(calendar_date) FROM judged e
        WHERE e.currency = d.currency AND e.calendar_date < d.calendar_date
          AND isodow(e.calendar_date) <= 5 AND e.closed_countries = 0) AS previous_business_day
FROM judged d
