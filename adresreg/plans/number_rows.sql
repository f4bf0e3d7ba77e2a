-- Dense numbering of every house-number row by postcode, number, letter, suffix and gid.
SELECT gid, row_number() OVER (ORDER BY postcode ASC NULLS LAST, huisnummer ASC NULLS LAST,
                                        huisletter ASC NULLS LAST, huisnummertoevoeging ASC NULLS LAST, gid)::BIGINT AS n
FROM nummeraanduiding
