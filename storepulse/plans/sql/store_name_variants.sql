SELECT tienda, folded,
       first_value(tienda) OVER (PARTITION BY folded ORDER BY row_count DESC, tienda) AS canonical,
       row_count
FROM (SELECT tienda, folded(tienda) AS folded, count(*) AS row_count
      FROM {store_mentions} GROUP BY tienda)
QUALIFY count(*) OVER (PARTITION BY folded) > 1
