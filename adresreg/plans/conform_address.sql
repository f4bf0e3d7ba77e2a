-- Current house numbers with letter, suffix and postcode cut to 1, 4 and 6 characters.
SELECT gid, identificatie, huisnummer, left(huisletter, 1) AS huisletter,
       left(huisnummertoevoeging, 4) AS huisnummertoevoeging, left(postcode, 6) AS postcode
FROM nummeraanduiding
WHERE aanduidingrecordinactief = false AND begindatumtijdvakgeldigheid <= TIMESTAMP '2026-01-01 00:00:00' AND TIMESTAMP '2026-01-01 00:00:00' <= coalesce(einddatumtijdvakgeldigheid, TIMESTAMP '2026-01-01 00:00:00') AND nummeraanduidingstatus <> 'Naamgeving ingetrokken'
