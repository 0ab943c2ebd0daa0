SELECT *, year({{utc_date arrived_at}})::INT AS year, month({{utc_date arrived_at}})::INT AS month,
       day({{utc_date arrived_at}})::INT AS day
FROM live_messages
