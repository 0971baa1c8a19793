WITH named AS (
    SELECT visit, intencion_compra, unnest(choices(limitantes_compra)) AS barrier
    FROM (SELECT *, row_number() OVER () AS visit FROM field_visits)
),
counted AS MATERIALIZED (SELECT *, count(*) OVER (PARTITION BY barrier) AS n FROM named)
SELECT a.barrier AS barrier_a, b.barrier AS barrier_b, count(*) AS visits,
       a.n AS visits_a, b.n AS visits_b,
       count(*) * (SELECT count(DISTINCT visit) FROM counted) / (a.n * b.n) AS lift,
       count(*) FILTER (a.intencion_compra = 'Sí') AS interested
FROM counted a JOIN counted b ON a.visit = b.visit AND a.barrier < b.barrier
GROUP BY a.barrier, b.barrier, a.n, b.n
