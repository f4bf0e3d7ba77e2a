-- For every month start, the valid existing version with the largest gid of every unit.
WITH months AS (
  SELECT unnest(generate_series(TIMESTAMP '2016-01-01', TIMESTAMP '2026-01-01', INTERVAL 1 MONTH)) AS t
), valid AS (
  SELECT t, identificatie, arg_max(coalesce(list_contains(gebruiksdoel, 'woonfunctie'), false), gid) AS home
  FROM verblijfsobject JOIN months
    ON begindatumtijdvakgeldigheid <= t AND t <= coalesce(einddatumtijdvakgeldigheid, t)
  WHERE NOT aanduidingrecordinactief
    AND verblijfsobjectstatus NOT IN ('Niet gerealiseerd verblijfsobject', 'Verblijfsobject ingetrokken',
                                      'Verblijfsobject ten onrechte opgevoerd')
  GROUP BY t, identificatie
)
SELECT t::DATE AS month, (identificatie::BIGINT // 1000000000000)::INT AS gemeentecode, count(*) AS units,
       count(*) FILTER (home) AS homes
FROM valid GROUP BY 1, 2
