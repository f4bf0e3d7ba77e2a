-- Current, not withdrawn house numbers with the eighteen address columns.
SELECT gid, identificatie, aanduidingrecordinactief, aanduidingrecordcorrectie, officieel, inonderzoek,
       documentnummer, documentdatum, huisnummer, huisletter, huisnummertoevoeging, postcode,
       nummeraanduidingstatus, typeadresseerbaarobject, gerelateerdeopenbareruimte, gerelateerdewoonplaats,
       begindatumtijdvakgeldigheid, einddatumtijdvakgeldigheid
FROM nummeraanduiding
WHERE aanduidingrecordinactief = false AND begindatumtijdvakgeldigheid <= TIMESTAMP '2026-01-01 00:00:00' AND TIMESTAMP '2026-01-01 00:00:00' <= coalesce(einddatumtijdvakgeldigheid, TIMESTAMP '2026-01-01 00:00:00') AND nummeraanduidingstatus <> 'Naamgeving ingetrokken'
