WITH old AS (
  SELECT DISTINCT woonplaatscode, gemeentecode AS old_code FROM gemeente_woonplaats
  WHERE begindatumtijdvakgeldigheid <= TIMESTAMP '2018-01-01'
    AND TIMESTAMP '2018-01-01' <= coalesce(einddatumtijdvakgeldigheid, TIMESTAMP '2018-01-01')
), new AS (
  SELECT DISTINCT woonplaatscode, gemeentecode AS new_code FROM gemeente_woonplaats
  WHERE begindatumtijdvakgeldigheid <= TIMESTAMP '2026-01-01'
    AND TIMESTAMP '2026-01-01' <= coalesce(einddatumtijdvakgeldigheid, TIMESTAMP '2026-01-01')
), moved AS (
  SELECT woonplaatscode, old_code, new_code FROM old LEFT JOIN new USING (woonplaatscode)
), numbers AS (
  SELECT DISTINCT n.identificatie, s.gerelateerdewoonplaats AS woonplaatscode
  FROM nummeraanduiding n JOIN openbareruimte s ON n.gerelateerdeopenbareruimte = s.identificatie
  WHERE NOT n.aanduidingrecordinactief AND NOT s.aanduidingrecordinactief
    AND n.nummeraanduidingstatus <> 'Naamgeving ingetrokken' AND s.openbareruimtestatus = 'Naamgeving uitgegeven'
    AND n.begindatumtijdvakgeldigheid <= TIMESTAMP '2026-01-01'
    AND TIMESTAMP '2026-01-01' <= coalesce(n.einddatumtijdvakgeldigheid, TIMESTAMP '2026-01-01')
    AND s.begindatumtijdvakgeldigheid <= TIMESTAMP '2026-01-01'
    AND TIMESTAMP '2026-01-01' <= coalesce(s.einddatumtijdvakgeldigheid, TIMESTAMP '2026-01-01')
), whole AS (
  SELECT old_code, count(DISTINCT identificatie) AS n FROM moved JOIN numbers USING (woonplaatscode) GROUP BY old_code
)
SELECT old_code, new_code, count(DISTINCT woonplaatscode) AS towns, count(DISTINCT identificatie) AS house_numbers,
       count(DISTINCT identificatie) / nullif(any_value(whole.n), 0) AS share
FROM moved LEFT JOIN numbers USING (woonplaatscode) LEFT JOIN whole USING (old_code)
GROUP BY old_code, new_code
