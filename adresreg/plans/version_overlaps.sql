-- Pairs of versions of one object whose validity intervals overlap.
WITH t AS (
  SELECT 'nummeraanduiding' AS table_name, gid, identificatie, begindatumtijdvakgeldigheid AS b, einddatumtijdvakgeldigheid AS e FROM nummeraanduiding WHERE aanduidingrecordinactief = false AND begindatumtijdvakgeldigheid IS NOT NULL
  UNION ALL SELECT 'verblijfsobject' AS table_name, gid, identificatie, begindatumtijdvakgeldigheid AS b, einddatumtijdvakgeldigheid AS e FROM verblijfsobject WHERE aanduidingrecordinactief = false AND begindatumtijdvakgeldigheid IS NOT NULL
  UNION ALL SELECT 'ligplaats' AS table_name, gid, identificatie, begindatumtijdvakgeldigheid AS b, einddatumtijdvakgeldigheid AS e FROM ligplaats WHERE aanduidingrecordinactief = false AND begindatumtijdvakgeldigheid IS NOT NULL
  UNION ALL SELECT 'standplaats' AS table_name, gid, identificatie, begindatumtijdvakgeldigheid AS b, einddatumtijdvakgeldigheid AS e FROM standplaats WHERE aanduidingrecordinactief = false AND begindatumtijdvakgeldigheid IS NOT NULL
  UNION ALL SELECT 'openbareruimte' AS table_name, gid, identificatie, begindatumtijdvakgeldigheid AS b, einddatumtijdvakgeldigheid AS e FROM openbareruimte WHERE aanduidingrecordinactief = false AND begindatumtijdvakgeldigheid IS NOT NULL
  UNION ALL SELECT 'woonplaats' AS table_name, gid, identificatie, begindatumtijdvakgeldigheid AS b, einddatumtijdvakgeldigheid AS e FROM woonplaats WHERE aanduidingrecordinactief = false AND begindatumtijdvakgeldigheid IS NOT NULL
  UNION ALL SELECT 'pand' AS table_name, gid, identificatie, begindatumtijdvakgeldigheid AS b, einddatumtijdvakgeldigheid AS e FROM pand WHERE aanduidingrecordinactief = false AND begindatumtijdvakgeldigheid IS NOT NULL
  UNION ALL SELECT 'adresseerbaarobjectnevenadres' AS table_name, gid, identificatie, begindatumtijdvakgeldigheid AS b, einddatumtijdvakgeldigheid AS e FROM adresseerbaarobjectnevenadres WHERE aanduidingrecordinactief = false AND begindatumtijdvakgeldigheid IS NOT NULL
)
SELECT a.table_name, a.identificatie,
       least(a.gid, b.gid) AS gid_a, greatest(a.gid, b.gid) AS gid_b,
       CASE WHEN a.gid < b.gid THEN a.b ELSE b.b END AS begin_a,
       CASE WHEN a.gid < b.gid THEN b.b ELSE a.b END AS begin_b
FROM t a JOIN t b ON a.table_name = b.table_name AND a.identificatie = b.identificatie AND a.b < b.b
WHERE b.b < least(coalesce(a.e, TIMESTAMP '9999-12-31'), coalesce(b.e, TIMESTAMP '9999-12-31'))
