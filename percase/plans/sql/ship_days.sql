-- The calendar under the transfer system's yyyymmdd key.
SELECT DISTINCT strftime(cal_date, '%Y%m%d')::INTEGER AS ship_date, cal_date, week_start
FROM dim_time
