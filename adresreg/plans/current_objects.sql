-- Current existing units, berths and pitches with main address and one point.
WITH places AS (
  SELECT 'LIG' AS object_type, gid, identificatie, hoofdadres, geovlak FROM ligplaats
  WHERE aanduidingrecordinactief = false AND begindatumtijdvakgeldigheid <= TIMESTAMP '2026-01-01 00:00:00'
    AND TIMESTAMP '2026-01-01 00:00:00' <= coalesce(einddatumtijdvakgeldigheid, TIMESTAMP '2026-01-01 00:00:00')
    AND ligplaatsstatus = 'Plaats aangewezen'
  UNION ALL
  SELECT 'STA', gid, identificatie, hoofdadres, geovlak FROM standplaats
  WHERE aanduidingrecordinactief = false AND begindatumtijdvakgeldigheid <= TIMESTAMP '2026-01-01 00:00:00'
    AND TIMESTAMP '2026-01-01 00:00:00' <= coalesce(einddatumtijdvakgeldigheid, TIMESTAMP '2026-01-01 00:00:00')
    AND standplaatsstatus = 'Plaats aangewezen'
), polys AS (
  SELECT object_type, gid, unnest(geovlak) AS poly FROM places
), rings AS (
  SELECT object_type, gid, unnest(poly) AS ring, generate_subscripts(poly, 1) AS k FROM polys
), edges AS (
  SELECT object_type, gid, k, len(ring) AS m, unnest(range(1, len(ring) + 1)) AS i, ring FROM rings
), terms AS (
  SELECT object_type, gid, k,
         sum(ring[i].x * ring[i % m + 1].y - ring[i % m + 1].x * ring[i].y) AS s,
         sum((ring[i].x + ring[i % m + 1].x) * (ring[i].x * ring[i % m + 1].y - ring[i % m + 1].x * ring[i].y)) AS sx,
         sum((ring[i].y + ring[i % m + 1].y) * (ring[i].x * ring[i % m + 1].y - ring[i % m + 1].x * ring[i].y)) AS sy
  FROM edges GROUP BY object_type, gid, k, ring
), centroid AS (
  SELECT object_type, gid,
         sum(CASE WHEN k = 1 THEN 1 ELSE -1 END * abs(s) / 2) AS area,
         sum(CASE WHEN k = 1 THEN 1 ELSE -1 END * sign(s) * sx / 6) AS mx,
         sum(CASE WHEN k = 1 THEN 1 ELSE -1 END * sign(s) * sy / 6) AS my
  FROM terms GROUP BY object_type, gid
), objects AS (
  SELECT 'VBO' AS object_type, gid, identificatie, hoofdadres, geopunt.x AS x, geopunt.y AS y, geopunt.z AS z
  FROM verblijfsobject
  WHERE aanduidingrecordinactief = false AND begindatumtijdvakgeldigheid <= TIMESTAMP '2026-01-01 00:00:00'
    AND TIMESTAMP '2026-01-01 00:00:00' <= coalesce(einddatumtijdvakgeldigheid, TIMESTAMP '2026-01-01 00:00:00')
    AND verblijfsobjectstatus NOT IN ('Niet gerealiseerd verblijfsobject', 'Verblijfsobject ingetrokken',
                                      'Verblijfsobject ten onrechte opgevoerd')
  UNION ALL
  SELECT p.object_type, p.gid, p.identificatie, p.hoofdadres,
         CASE WHEN c.area <> 0 THEN c.mx / c.area END, CASE WHEN c.area <> 0 THEN c.my / c.area END, 0.0
  FROM places p LEFT JOIN centroid c USING (object_type, gid)
)
SELECT object_type, gid, identificatie, hoofdadres, x, y, z FROM objects
