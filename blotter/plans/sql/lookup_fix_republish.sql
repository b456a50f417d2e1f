SELECT coalesce(o.Month, n.Month) AS Month, coalesce(o.District, n.District) AS District,
       coalesce(o.PrimaryDescription, n.PrimaryDescription) AS PrimaryDescription,
       CASE WHEN o.TotalCrimes IS NULL THEN 'insert' WHEN n.TotalCrimes IS NULL THEN 'delete' ELSE 'update' END AS action,
       o.TotalCrimes AS old_total, n.TotalCrimes AS new_total, o.FBICrimes AS old_fbi, n.FBICrimes AS new_fbi
FROM @monthly_stats_legacy_codes@ o
FULL OUTER JOIN @monthly_stats@ n
  ON o.Month = n.Month AND o.District = n.District AND o.PrimaryDescription IS NOT DISTINCT FROM n.PrimaryDescription
WHERE o.TotalCrimes IS NULL OR n.TotalCrimes IS NULL
   OR NOT (o.TotalCrimes = n.TotalCrimes AND o.Arrests = n.Arrests
           AND o.DomesticCrimes = n.DomesticCrimes AND o.FBICrimes = n.FBICrimes)
