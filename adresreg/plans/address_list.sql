-- The address list at 2026-01-01: main and type-checked secondary addresses of current objects,
-- resolved through existing towns with the own-town override, cut, labelled, tokenised, numbered.
WITH n AS (
  SELECT * FROM nummeraanduiding
  WHERE aanduidingrecordinactief = false AND begindatumtijdvakgeldigheid <= TIMESTAMP '2026-01-01 00:00:00'
    AND TIMESTAMP '2026-01-01 00:00:00' <= coalesce(einddatumtijdvakgeldigheid, TIMESTAMP '2026-01-01 00:00:00')
    AND nummeraanduidingstatus <> 'Naamgeving ingetrokken'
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
  SELECT o.object_type, o.identificatie AS adresseerbaarobject, n.gid AS number_gid, n.identificatie AS nummeraanduiding,
         false AS nevenadres, o.x, o.y, o.z
  FROM objects o JOIN n ON n.identificatie = o.hoofdadres
  UNION ALL
  SELECT o.object_type, o.identificatie, n.gid, n.identificatie, true, o.x, o.y, o.z FROM links k
  JOIN objects o ON o.identificatie = k.identificatie JOIN n ON n.identificatie = k.nevenadres
  WHERE o.object_type = 'VBO' OR (o.object_type = 'LIG' AND n.typeadresseerbaarobject = 'Ligplaats')
     OR (o.object_type = 'STA' AND n.typeadresseerbaarobject = 'Standplaats')
), s AS (
  SELECT * FROM openbareruimte
  WHERE aanduidingrecordinactief = false AND begindatumtijdvakgeldigheid <= TIMESTAMP '2026-01-01 00:00:00'
    AND TIMESTAMP '2026-01-01 00:00:00' <= coalesce(einddatumtijdvakgeldigheid, TIMESTAMP '2026-01-01 00:00:00')
    AND openbareruimtestatus = 'Naamgeving uitgegeven'
), w AS (
  SELECT * FROM woonplaats
  WHERE aanduidingrecordinactief = false AND begindatumtijdvakgeldigheid <= TIMESTAMP '2026-01-01 00:00:00'
    AND TIMESTAMP '2026-01-01 00:00:00' <= coalesce(einddatumtijdvakgeldigheid, TIMESTAMP '2026-01-01 00:00:00')
    AND woonplaatsstatus = 'Woonplaats aangewezen'
), l AS (
  SELECT * FROM gemeente_woonplaats
  WHERE begindatumtijdvakgeldigheid <= TIMESTAMP '2026-01-01 00:00:00'
    AND TIMESTAMP '2026-01-01 00:00:00' <= coalesce(einddatumtijdvakgeldigheid, TIMESTAMP '2026-01-01 00:00:00')
), own AS (
  SELECT w.identificatie AS own_id, w.woonplaatsnaam AS own_town, m.gemeentenaam AS own_muni,
         m.provincienaam AS own_prov
  FROM w LEFT JOIN l ON l.woonplaatscode = w.identificatie
  LEFT JOIN gemeente_provincie m ON m.gemeentecode = l.gemeentecode
), resolved AS (
  SELECT n.gid AS number_gid, s.openbareruimtenaam AS street, n.huisnummer, n.huisletter, n.huisnummertoevoeging,
         n.postcode, coalesce(own.own_town, w.woonplaatsnaam) AS town,
         coalesce(own.own_muni, m.gemeentenaam) AS muni, coalesce(own.own_prov, m.provincienaam) AS prov
  FROM n
  JOIN s ON s.identificatie = n.gerelateerdeopenbareruimte
  JOIN w ON w.identificatie = s.gerelateerdewoonplaats
  JOIN l ON l.woonplaatscode = w.identificatie
  JOIN gemeente_provincie m ON m.gemeentecode = l.gemeentecode
  LEFT JOIN own ON own.own_id = n.gerelateerdewoonplaats
), labelled AS (
  SELECT a.*, r.*,
         r.street || ' ' || CAST(r.huisnummer AS VARCHAR) || ' '
           || trim(coalesce(r.huisletter, '') || ' ' || coalesce(r.huisnummertoevoeging, '')) || ' ' || r.town AS label
  FROM addr a JOIN resolved r USING (number_gid)
), rows AS (
  SELECT left(street, 80) AS openbareruimtenaam, huisnummer, left(huisletter, 1) AS huisletter,
         left(huisnummertoevoeging, 4) AS huisnummertoevoeging, left(postcode, 6) AS postcode,
         left(town, 80) AS woonplaatsnaam, left(muni, 80) AS gemeentenaam, left(prov, 16) AS provincienaam,
         object_type AS typeadresseerbaarobject, adresseerbaarobject, nummeraanduiding, nevenadres, x, y, z, label,
         CASE WHEN label IS NOT NULL THEN regexp_extract_all(lower(label), '[\p{L}\p{N}]+') END AS words
  FROM labelled
)
SELECT 3 AS refresh_no,
       row_number() OVER (ORDER BY openbareruimtenaam, huisnummer, huisletter, huisnummertoevoeging, postcode,
                                   woonplaatsnaam, gemeentenaam, adresseerbaarobject, nummeraanduiding, nevenadres,
                                   x, y, z)::BIGINT AS gid,
       openbareruimtenaam, huisnummer, huisletter, huisnummertoevoeging, postcode, woonplaatsnaam, gemeentenaam,
       provincienaam, typeadresseerbaarobject, adresseerbaarobject, nummeraanduiding, nevenadres, x, y, z, label,
       list_transform(list_sort(list_distinct(words)),
                      lambda t: {'token': t, 'positions': list_filter(range(1, len(words) + 1), lambda i: words[i] = t)})
         AS tokens
FROM rows
