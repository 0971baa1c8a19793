WITH RECURSIVE farms AS (
    SELECT * FROM (SELECT choices(cultivos) AS basket FROM crm_leads) WHERE len(basket) > 0
),
subsets (basket, members) AS (
    SELECT basket, [unnest(basket)] FROM farms
    UNION ALL
    SELECT basket, list_append(members, crop)
    FROM (SELECT *, unnest(basket) AS crop FROM subsets)
    WHERE crop > members[-1]
)
SELECT array_to_string(members, ',') AS crops, len(members)::INTEGER AS crop_count,
       count(*) AS baskets, count(*) / (SELECT count(*) FROM farms) AS support
FROM subsets
GROUP BY members
HAVING count(*) * 500 >= (SELECT count(*) FROM farms)
