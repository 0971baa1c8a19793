SELECT crop, count(*) AS leads, count(*) FILTER (len(crops) = 1) AS sole_leads,
       count(DISTINCT text(tienda)) AS stores,
       sum(greatest(measure(hectareas), 0) / len(crops)) AS hectareas
FROM (SELECT *, unnest(crops) AS crop FROM (SELECT *, choices(cultivos) AS crops FROM crm_leads))
GROUP BY crop
