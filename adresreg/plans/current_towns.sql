-- Current towns with existence and geometry flags.
SELECT gid, identificatie, woonplaatsnaam, woonplaatsstatus,
       coalesce(woonplaatsstatus = 'Woonplaats aangewezen', false) AS existing,
       geovlak IS NOT NULL AS has_geometry,
       coalesce(len(geovlak), 0)::INTEGER AS polygon_count
FROM woonplaats
WHERE aanduidingrecordinactief = false AND begindatumtijdvakgeldigheid <= TIMESTAMP '2026-01-01 00:00:00' AND TIMESTAMP '2026-01-01 00:00:00' <= coalesce(einddatumtijdvakgeldigheid, TIMESTAMP '2026-01-01 00:00:00')
