-- Centroid of every current town with each current link and municipality, numbered.
WITH g AS (
  SELECT 'woonplaats' AS table_name, gid, identificatie, woonplaatsnaam, geovlak FROM woonplaats
  WHERE aanduidingrecordinactief = false AND begindatumtijdvakgeldigheid <= TIMESTAMP '2026-01-01 00:00:00'
    AND TIMESTAMP '2026-01-01 00:00:00' <= coalesce(einddatumtijdvakgeldigheid, TIMESTAMP '2026-01-01 00:00:00')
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
), l AS (
  SELECT * FROM gemeente_woonplaats
  WHERE begindatumtijdvakgeldigheid <= TIMESTAMP '2026-01-01 00:00:00'
    AND TIMESTAMP '2026-01-01 00:00:00' <= coalesce(einddatumtijdvakgeldigheid, TIMESTAMP '2026-01-01 00:00:00')
), rows AS (
  SELECT m.provincienaam AS provincie, m.gemeentenaam AS gemeente, g.woonplaatsnaam AS woonplaats,
         CASE WHEN c.area <> 0 THEN c.mx / c.area END AS x, CASE WHEN c.area <> 0 THEN c.my / c.area END AS y
  FROM g LEFT JOIN c USING (table_name, gid)
  JOIN l ON l.woonplaatscode = g.identificatie
  JOIN gemeente_provincie m ON m.gemeentecode = l.gemeentecode
)
SELECT 8 AS refresh_no,
       row_number() OVER (ORDER BY provincie, gemeente, woonplaats, x, y)::BIGINT AS gid, *
FROM rows
