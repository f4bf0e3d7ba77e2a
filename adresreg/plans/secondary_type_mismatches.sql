-- Secondary addresses of berths and pitches whose house number names another object type.
WITH o AS (
  SELECT 'LIG' AS object_type, gid, identificatie FROM ligplaats
  WHERE aanduidingrecordinactief = false AND begindatumtijdvakgeldigheid <= TIMESTAMP '2026-01-01 00:00:00' AND TIMESTAMP '2026-01-01 00:00:00' <= coalesce(einddatumtijdvakgeldigheid, TIMESTAMP '2026-01-01 00:00:00') AND ligplaatsstatus = 'Plaats aangewezen'
  UNION ALL
  SELECT 'STA', gid, identificatie FROM standplaats
  WHERE aanduidingrecordinactief = false AND begindatumtijdvakgeldigheid <= TIMESTAMP '2026-01-01 00:00:00' AND TIMESTAMP '2026-01-01 00:00:00' <= coalesce(einddatumtijdvakgeldigheid, TIMESTAMP '2026-01-01 00:00:00') AND standplaatsstatus = 'Plaats aangewezen'
), n AS (
  SELECT * FROM nummeraanduiding WHERE aanduidingrecordinactief = false AND begindatumtijdvakgeldigheid <= TIMESTAMP '2026-01-01 00:00:00' AND TIMESTAMP '2026-01-01 00:00:00' <= coalesce(einddatumtijdvakgeldigheid, TIMESTAMP '2026-01-01 00:00:00') AND nummeraanduidingstatus <> 'Naamgeving ingetrokken'
), k AS (
  SELECT * FROM adresseerbaarobjectnevenadres WHERE aanduidingrecordinactief = false AND begindatumtijdvakgeldigheid <= TIMESTAMP '2026-01-01 00:00:00' AND TIMESTAMP '2026-01-01 00:00:00' <= coalesce(einddatumtijdvakgeldigheid, TIMESTAMP '2026-01-01 00:00:00')
)
SELECT o.object_type, k.gid AS link_gid, o.identificatie AS adresseerbaarobject, n.gid AS number_gid,
       n.identificatie AS nummeraanduiding, n.typeadresseerbaarobject
FROM k JOIN o ON o.identificatie = k.identificatie JOIN n ON n.identificatie = k.nevenadres
WHERE NOT coalesce(n.typeadresseerbaarobject = CASE o.object_type WHEN 'LIG' THEN 'Ligplaats' ELSE 'Standplaats' END,
                   false)
