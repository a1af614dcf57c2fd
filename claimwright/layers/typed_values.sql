-- What each `value` reads as, if anything.
SELECT *,
       CASE WHEN regexp_full_match(bare, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
             AND isfinite(try_cast(bare AS DOUBLE))
            THEN try_cast(bare AS DOUBLE) END AS as_number,
       CASE WHEN regexp_full_match(bare, '\d{4}-\d\d-\d\d') AND bare NOT LIKE '0000%'
            THEN try_cast(bare AS DATE) END AS as_date,
       CASE WHEN bare NOT LIKE '0000%' AND regexp_full_match(
                bare, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)?')
            THEN try_cast(
                bare || if(regexp_matches(bare, '(Z|[+-]\d\d:\d\d)$'), '', 'Z') AS TIMESTAMPTZ)
       END AS as_timestamp
FROM (SELECT *, trim(value, ' ') AS bare FROM {{ texts }})
