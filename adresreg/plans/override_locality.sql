-- The own town of a house number overrides the street's town, per name column.
WITH n AS (
  SELECT * FROM nummeraanduiding WHERE aanduidingrecordinactief = false AND begindatumtijdvakgeldigheid <= TIMESTAMP '2026-01-01 00:00:00' AND TIMESTAMP '2026-01-01 00:00:00' <= coalesce(einddatumtijdvakgeldigheid, TIMESTAMP '2026-01-01 00:00:00') AND nummeraanduidingstatus <> 'Naamgeving ingetrokken'
), s AS (
  SELECT * FROM openbareruimte WHERE aanduidingrecordinactief = false AND begindatumtijdvakgeldigheid <= TIMESTAMP '2026-01-01 00:00:00' AND TIMESTAMP '2026-01-01 00:00:00' <= coalesce(einddatumtijdvakgeldigheid, TIMESTAMP '2026-01-01 00:00:00') AND openbareruimtestatus = 'Naamgeving uitgegeven'
), w AS (
  SELECT * FROM woonplaats WHERE aanduidingrecordinactief = false AND begindatumtijdvakgeldigheid <= TIMESTAMP '2026-01-01 00:00:00' AND TIMESTAMP '2026-01-01 00:00:00' <= coalesce(einddatumtijdvakgeldigheid, TIMESTAMP '2026-01-01 00:00:00') AND woonplaatsstatus = 'Woonplaats aangewezen'
), l AS (
  SELECT * FROM gemeente_woonplaats
  WHERE begindatumtijdvakgeldigheid <= TIMESTAMP '2026-01-01 00:00:00'
    AND TIMESTAMP '2026-01-01 00:00:00' <= coalesce(einddatumtijdvakgeldigheid, TIMESTAMP '2026-01-01 00:00:00')
), r AS (
  SELECT n.gid AS number_gid, n.identificatie AS nummeraanduiding, n.gerelateerdewoonplaats,
         s.gid AS street_gid, s.openbareruimtenaam, w.gid AS town_gid, w.woonplaatsnaam,
         l.gid AS link_gid, l.gemeentecode, m.gemeentenaam, m.provinciecode, m.provincienaam
  FROM n
  JOIN s ON s.identificatie = n.gerelateerdeopenbareruimte
  JOIN w ON w.identificatie = s.gerelateerdewoonplaats
  JOIN l ON l.woonplaatscode = w.identificatie
  JOIN gemeente_provincie m ON m.gemeentecode = l.gemeentecode
), own AS (
  SELECT w.identificatie AS own_id, w.woonplaatsnaam AS own_town, m.gemeentenaam AS own_muni,
         m.provincienaam AS own_prov
  FROM w
  LEFT JOIN l ON l.woonplaatscode = w.identificatie
  LEFT JOIN gemeente_provincie m ON m.gemeentecode = l.gemeentecode
)
SELECT r.number_gid, r.street_gid, r.town_gid, r.link_gid,
       coalesce(own.own_town, r.woonplaatsnaam) AS woonplaatsnaam,
       coalesce(own.own_muni, r.gemeentenaam) AS gemeentenaam,
       coalesce(own.own_prov, r.provincienaam) AS provincienaam,
       own.own_id IS NOT NULL AS overridden
FROM r LEFT JOIN own ON own.own_id = r.gerelateerdewoonplaats
