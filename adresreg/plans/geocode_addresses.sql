-- The geocoding table at 2026-01-01: current numbers with a postcode, their main and
-- unchecked secondary objects, resolved with towns current whatever their status, numbered.
WITH n AS (
  SELECT * FROM nummeraanduiding
  WHERE aanduidingrecordinactief = false AND begindatumtijdvakgeldigheid <= TIMESTAMP '2026-01-01 00:00:00'
    AND TIMESTAMP '2026-01-01 00:00:00' <= coalesce(einddatumtijdvakgeldigheid, TIMESTAMP '2026-01-01 00:00:00')
    AND nummeraanduidingstatus <> 'Naamgeving ingetrokken' AND postcode IS NOT NULL
), places AS (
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
), links AS (
  SELECT * FROM adresseerbaarobjectnevenadres
  WHERE aanduidingrecordinactief = false AND begindatumtijdvakgeldigheid <= TIMESTAMP '2026-01-01 00:00:00'
    AND TIMESTAMP '2026-01-01 00:00:00' <= coalesce(einddatumtijdvakgeldigheid, TIMESTAMP '2026-01-01 00:00:00')
), addr AS (
  SELECT n.gid AS number_gid, o.x, o.y, o.z FROM objects o JOIN n ON n.identificatie = o.hoofdadres
  UNION ALL
  SELECT n.gid, o.x, o.y, o.z FROM links k
  JOIN objects o ON o.identificatie = k.identificatie JOIN n ON n.identificatie = k.nevenadres
), s AS (
  SELECT * FROM openbareruimte
  WHERE aanduidingrecordinactief = false AND begindatumtijdvakgeldigheid <= TIMESTAMP '2026-01-01 00:00:00'
    AND TIMESTAMP '2026-01-01 00:00:00' <= coalesce(einddatumtijdvakgeldigheid, TIMESTAMP '2026-01-01 00:00:00')
    AND openbareruimtestatus = 'Naamgeving uitgegeven'
), w AS (
  SELECT * FROM woonplaats
  WHERE aanduidingrecordinactief = false AND begindatumtijdvakgeldigheid <= TIMESTAMP '2026-01-01 00:00:00'
    AND TIMESTAMP '2026-01-01 00:00:00' <= coalesce(einddatumtijdvakgeldigheid, TIMESTAMP '2026-01-01 00:00:00')
), l AS (
  SELECT * FROM gemeente_woonplaats
  WHERE begindatumtijdvakgeldigheid <= TIMESTAMP '2026-01-01 00:00:00'
    AND TIMESTAMP '2026-01-01 00:00:00' <= coalesce(einddatumtijdvakgeldigheid, TIMESTAMP '2026-01-01 00:00:00')
), rows AS (
  SELECT left(s.openbareruimtenaam, 80) AS straatnaam, n.huisnummer, left(n.huisletter, 1) AS huisletter,
         left(n.huisnummertoevoeging, 4) AS toevoeging, left(n.postcode, 6) AS postcode,
         left(w.woonplaatsnaam, 80) AS woonplaats, left(m.gemeentenaam, 80) AS gemeente,
         left(m.provincienaam, 16) AS provincie, a.x, a.y, a.z
  FROM addr a
  JOIN n ON n.gid = a.number_gid
  JOIN s ON s.identificatie = n.gerelateerdeopenbareruimte
  JOIN w ON w.identificatie = s.gerelateerdewoonplaats
  JOIN l ON l.woonplaatscode = w.identificatie
  JOIN gemeente_provincie m ON m.gemeentecode = l.gemeentecode
)
SELECT 4 AS refresh_no,
       row_number() OVER (ORDER BY straatnaam, huisnummer, huisletter, toevoeging, postcode, woonplaats, gemeente,
                                   provincie, x, y, z)::BIGINT AS gid,
       *
FROM rows
