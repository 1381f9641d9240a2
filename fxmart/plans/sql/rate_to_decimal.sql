-- Decimal(8,3) reading of each distinct rate text.
SELECT rate_text,
       CASE WHEN regexp_full_match(regexp_replace(rate_text, '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            THEN try_cast(regexp_replace(rate_text, '^\s+|\s+$', '', 'g') AS DECIMAL(8,3)) END AS rate
FROM (SELECT DISTINCT usd_exchange_rate AS rate_text FROM exchange_rate_raw WHERE usd_exchange_rate IS NOT NULL)
