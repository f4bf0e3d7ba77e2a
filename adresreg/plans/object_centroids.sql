-- Area and area-weighted centroid of every berth, pitch, building and town geometry.
WITH g AS (
  SELECT 'ligplaats' AS table_name, gid, identificatie, geovlak FROM ligplaats
  UNION ALL SELECT 'standplaats', gid, identificatie, geovlak FROM standplaats
  UNION ALL SELECT 'pand', gid, identificatie, geovlak FROM pand
  UNION ALL SELECT 'woonplaats', gid, identificatie, geovlak FROM woonplaats
), polys AS (
  SELECT table_name, gid, unnest(geovlak) AS poly FROM g
), rings AS (
  SELECT table_name, gid, unnest(poly) AS ring, generate_subscripts(poly, 1) AS k FROM polys
), edges AS (
  SELECT table_name, gid, k, len(ring) AS m, unnest(range(1, len(ring) + 1)) AS i, ring FROM rings
), terms AS (
  SELECT table_name, gid, k,
         sum(ring[i].x * ring[i % m + 1].y - ring[i % m + 1].x * ring[i].y) AS s,
         sum((ring[i].x + ring[i % m + 1].x) * (ring[i].x * ring[i % m + 1].y - ring[i % m + 1].x * ring[i].y)) AS sx,
         sum((ring[i].y + ring[i % m + 1].y) * (ring[i].x * ring[i % m + 1].y - ring[i % m + 1].x * ring[i].y)) AS sy
  FROM edges GROUP BY table_name, gid, k, ring
), c AS (
  SELECT table_name, gid,
         sum(CASE WHEN k = 1 THEN 1 ELSE -1 END * abs(s) / 2) AS area,
         sum(CASE WHEN k = 1 THEN 1 ELSE -1 END * sign(s) * sx / 6) AS mx,
         sum(CASE WHEN k = 1 THEN 1 ELSE -1 END * sign(s) * sy / 6) AS my
  FROM terms GROUP BY table_name, gid
)
SELECT g.table_name, g.gid, g.identificatie,
       CASE WHEN g.geovlak IS NOT NULL THEN coalesce(c.area, 0) END AS area,
       CASE WHEN c.area <> 0 THEN c.mx / c.area END AS cx,
       CASE WHEN c.area <> 0 THEN c.my / c.area END AS cy,
       coalesce(len(g.geovlak), 0)::INTEGER AS polygon_count,
       coalesce(list_sum(list_transform(g.geovlak, lambda p: len(p))), 0)::INTEGER AS ring_count
FROM g LEFT JOIN c USING (table_name, gid)
