SELECT stage, stage IN ('Ventas', 'Perdido', '(deleted)') AS is_terminal,
       count(valid_to) AS finished_stays,
       if(is_terminal, 0, count(*) - count(valid_to)) AS open_stays,
       if(is_terminal, count(*) - count(valid_to), 0) AS final_stays,
       avg(days) AS mean_days, max(days) AS max_days
FROM (SELECT *, date_sub('second', valid_from, valid_to) / 86400 AS days FROM {lead_stage_history})
GROUP BY stage
