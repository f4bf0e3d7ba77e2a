-- House-number records that appeared, disappeared or changed between two instants.
WITH c1 AS (SELECT * FROM nummeraanduiding WHERE aanduidingrecordinactief = false AND begindatumtijdvakgeldigheid <= TIMESTAMP '2025-01-01 00:00:00' AND TIMESTAMP '2025-01-01 00:00:00' <= coalesce(einddatumtijdvakgeldigheid, TIMESTAMP '2025-01-01 00:00:00') AND nummeraanduidingstatus <> 'Naamgeving ingetrokken'), c2 AS (SELECT * FROM nummeraanduiding WHERE aanduidingrecordinactief = false AND begindatumtijdvakgeldigheid <= TIMESTAMP '2026-01-01 00:00:00' AND TIMESTAMP '2026-01-01 00:00:00' <= coalesce(einddatumtijdvakgeldigheid, TIMESTAMP '2026-01-01 00:00:00') AND nummeraanduidingstatus <> 'Naamgeving ingetrokken'),
a AS (SELECT * FROM c1 QUALIFY row_number() OVER (PARTITION BY identificatie ORDER BY gid DESC) = 1),
b AS (SELECT * FROM c2 QUALIFY row_number() OVER (PARTITION BY identificatie ORDER BY gid DESC) = 1)
SELECT coalesce(a.identificatie, b.identificatie) AS identificatie,
       CASE WHEN a.gid IS NULL THEN 'added' WHEN b.gid IS NULL THEN 'removed' ELSE 'changed' END AS change,
       a.gid AS gid_t1, b.gid AS gid_t2, a.postcode AS postcode_t1, b.postcode AS postcode_t2
FROM a FULL OUTER JOIN b ON a.identificatie = b.identificatie
WHERE a.gid IS NULL OR b.gid IS NULL OR a.huisnummer IS DISTINCT FROM b.huisnummer OR a.huisletter IS DISTINCT FROM b.huisletter OR a.huisnummertoevoeging IS DISTINCT FROM b.huisnummertoevoeging OR a.postcode IS DISTINCT FROM b.postcode OR a.gerelateerdeopenbareruimte IS DISTINCT FROM b.gerelateerdeopenbareruimte OR a.gerelateerdewoonplaats IS DISTINCT FROM b.gerelateerdewoonplaats
