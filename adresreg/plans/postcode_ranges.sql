-- House numbers per street side that share a postcode: a range starts at a number whose predecessor lacks the postcode.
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
  SELECT n.huisnummer, upper(replace(n.postcode, ' ', '')) AS postcode, CASE WHEN n.huisnummer % 2 = 0 THEN 'even' ELSE 'odd' END AS side, n.gid AS number_gid, n.identificatie AS nummeraanduiding, n.gerelateerdewoonplaats,
         s.gid AS street_gid, s.openbareruimtenaam, w.gid AS town_gid, w.woonplaatsnaam,
         l.gid AS link_gid, l.gemeentecode, m.gemeentenaam, m.provinciecode, m.provincienaam
  FROM n
  JOIN s ON s.identificatie = n.gerelateerdeopenbareruimte
  JOIN w ON w.identificatie = s.gerelateerdewoonplaats
  JOIN l ON l.woonplaatscode = w.identificatie
  JOIN gemeente_provincie m ON m.gemeentecode = l.gemeentecode
), used AS (
  SELECT provincienaam, gemeentenaam, woonplaatsnaam, openbareruimtenaam, side, huisnummer, list(DISTINCT postcode) AS codes
  FROM r WHERE regexp_full_match(postcode, '[0-9]{4}[A-Z]{2}') GROUP BY ALL
), before AS (
  SELECT *, lag(codes) OVER (PARTITION BY provincienaam, gemeentenaam, woonplaatsnaam, openbareruimtenaam, side ORDER BY huisnummer) AS previous
  FROM used
), each AS (
  SELECT * EXCLUDE (codes), unnest(codes) AS postcode FROM before
), runs AS (
  SELECT *, count(*) FILTER (NOT coalesce(list_contains(previous, postcode), false)) OVER (
    PARTITION BY provincienaam, gemeentenaam, woonplaatsnaam, openbareruimtenaam, side, postcode ORDER BY huisnummer) AS run
  FROM each
)
SELECT provincienaam, gemeentenaam, woonplaatsnaam, openbareruimtenaam, side, postcode,
       min(huisnummer) AS from_number, max(huisnummer) AS to_number, count(*) AS numbers
FROM runs GROUP BY provincienaam, gemeentenaam, woonplaatsnaam, openbareruimtenaam, side, postcode, run
