-- Every readable DD-MON-YY text, upper-cased, with the day it means.
SELECT upper(strftime(moment, '%d-%b-%y')) AS text, moment::DATE AS day
FROM range(TIMESTAMP '2000-01-01', TIMESTAMP '2100-01-01', INTERVAL 1 DAY) AS days(moment)
