SELECT coalesce(p.Month, r.Month) AS Month, coalesce(p.District, r.District) AS District,
       coalesce(p.PrimaryDescription, r.PrimaryDescription) AS PrimaryDescription,
       CASE WHEN p.Month IS NULL THEN 'missing' WHEN r.Month IS NULL THEN 'extra' ELSE 'differs' END AS status,
       p.TotalCrimes AS published_total, r.TotalCrimes AS recomputed_total,
       p.FBICrimes AS published_fbi, r.FBICrimes AS recomputed_fbi
FROM (SELECT * FROM @latest_stats@
      WHERE Month IS NOT NULL AND District IS NOT NULL AND PrimaryDescription IS NOT NULL) p
FULL OUTER JOIN @monthly_stats@ r
  ON p.Month = r.Month AND p.District = r.District AND p.PrimaryDescription = r.PrimaryDescription
WHERE p.Month IS NULL OR r.Month IS NULL
   OR NOT (p.TotalCrimes = r.TotalCrimes AND p.Arrests = r.Arrests
           AND p.DomesticCrimes = r.DomesticCrimes AND p.FBICrimes = r.FBICrimes)
