-- Currency codes upper-cased and trimmed with their landed rates; AED always 1.0.
SELECT upper(regexp_replace(currency, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\pZ]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\pZ]+$', '', 'g')) AS currency, rate
FROM fx_rates
WHERE upper(regexp_replace(currency, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\pZ]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\pZ]+$', '', 'g')) <> 'AED'
UNION ALL SELECT 'AED', 1.0
