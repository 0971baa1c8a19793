WITH counted AS (
    SELECT number(roi_meses) AS payback_months, count(*) AS visits,
           count(text(intencion_compra)) AS answered,
           count(*) FILTER (intencion_compra = 'Sí') AS interested
    FROM field_visits
    GROUP BY 1
)
SELECT *, interested / nullif(answered, 0) AS share, (
    SELECT sum(sooner.interested) / nullif(sum(sooner.answered), 0)
    FROM counted sooner
    WHERE sooner.payback_months <= own.payback_months
) AS share_up_to
FROM counted own
