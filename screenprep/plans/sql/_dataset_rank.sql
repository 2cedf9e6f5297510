-- Precedence of dataset names: catalog order, then uncatalogued names by name.
SELECT dataset, row_number() OVER (ORDER BY dataset_ord NULLS LAST, dataset) - 1 AS rk
FROM (
  SELECT dataset, dataset_ord FROM dataset_catalog
  UNION ALL
  SELECT DISTINCT e.dataset, NULL FROM experiments e
  WHERE e.dataset NOT IN (SELECT dataset FROM dataset_catalog)
)
