SELECT requestId, brand, market,
       CASE WHEN runDate IS NULL OR runDate = '' THEN current_date
            WHEN regexp_full_match(runDate, '[0-9]{8}')
                 AND try_cast(substr(runDate, 1, 4) AS INTEGER) >= 1
                 AND try_cast(substr(runDate, 5, 2) AS INTEGER) BETWEEN 1 AND 12
                 AND try_cast(substr(runDate, 7, 2) AS INTEGER) BETWEEN 1 AND 31
            THEN least(make_date(CAST(substr(runDate, 1, 4) AS INTEGER), CAST(substr(runDate, 5, 2) AS INTEGER), 1)
                       + (CAST(substr(runDate, 7, 2) AS INTEGER) - 1),
                       last_day(make_date(CAST(substr(runDate, 1, 4) AS INTEGER), CAST(substr(runDate, 5, 2) AS INTEGER), 1)))
       END AS runDate,
       sellers AS topN,
       CASE WHEN (runDate IS NULL OR runDate = '')
                 OR (regexp_full_match(runDate, '[0-9]{8}')
                     AND try_cast(substr(runDate, 1, 4) AS INTEGER) >= 1
                     AND try_cast(substr(runDate, 5, 2) AS INTEGER) BETWEEN 1 AND 12
                     AND try_cast(substr(runDate, 7, 2) AS INTEGER) BETWEEN 1 AND 31)
            THEN 'ok' ELSE 'bad_run_date' END AS status
FROM profile_requests
