-- The flags that each listed date of each sheet should carry.
WITH listed AS {{distinct_dates}}
SELECT * FROM {{calendar_of_listed}}
